WITH totals AS (
  SELECT student_id, sum(tenths) AS s, count(tenths) AS n
  FROM (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades)
  GROUP BY student_id
),
means AS (SELECT student_id, sign(s) * ((200000 * abs(s) + n) // (2 * n)) AS millionths FROM totals),
lines AS (
  SELECT dept_name, s.student_id, e.student_id AS enrolled_id, millionths,
         first_name || ' ' || last_name AS student,
         max(millionths) OVER (PARTITION BY dept_name) AS best
  FROM departments d
  LEFT JOIN students s ON s.dept_id = d.dept_id
  LEFT JOIN enrollments e ON e.student_id = s.student_id
  LEFT JOIN means m ON m.student_id = s.student_id
),
grouped AS (
  SELECT dept_name, best, count(DISTINCT student_id) AS student_count,
         count(DISTINCT enrolled_id) AS enrolled_count, sum(millionths) AS s, count(millionths) AS n,
         max(student) FILTER (millionths = best) AS top_student
  FROM lines
  GROUP BY dept_name, best
)
SELECT dept_name, student_count, enrolled_count,
       (sign(s) * ((abs(s) + 5000 * n) // (10000 * n)) * 0.01)::DECIMAL(12, 2) AS dept_average,
       top_student,
       (sign(best) * ((abs(best) + 5000) // 10000) * 0.01)::DECIMAL(12, 2) AS top_average
FROM grouped
ORDER BY dept_average DESC NULLS LAST
