WITH scored AS (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades),
totals AS (
  SELECT course_name, count(student_id) AS graded_count, sum(tenths) AS s, count(tenths) AS n,
         count(*) FILTER (final_exam < 40 OR tenths < 500) AS fail_count
  FROM courses LEFT JOIN scored USING (course_id)
  GROUP BY course_name
)
SELECT course_name, graded_count,
       (sign(s) * ((20 * abs(s) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS class_average,
       fail_count
FROM totals
