WITH scored AS (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades),
totals AS (
  SELECT course_name, count(DISTINCT e.student_id) AS enrolled_count,
         sum(tenths) AS s, count(tenths) AS n, count(*) FILTER (tenths >= 500) AS passed
  FROM courses c
  LEFT JOIN enrollments e ON e.course_id = c.course_id
  LEFT JOIN scored g ON g.student_id = e.student_id AND g.course_id = e.course_id
  GROUP BY course_name
)
SELECT course_name, enrolled_count,
       (sign(s) * ((20 * abs(s) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS average,
       ((20000 * passed + enrolled_count) // nullif(2 * enrolled_count, 0) * 0.01)::DECIMAL(12, 2) AS pass_pct
FROM totals
