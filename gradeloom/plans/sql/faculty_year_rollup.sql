WITH placed AS (
  SELECT g.*, year(graded_on)::INT AS grade_year, faculty_name, d.dept_id,
         0.4 * midterm + 0.6 * final_exam AS w
  FROM grades g
  LEFT JOIN students s ON s.student_id = g.student_id
  LEFT JOIN departments d ON d.dept_id = s.dept_id
)
SELECT CASE grouping(grade_year, faculty_name, dept_id)
         WHEN 0 THEN 'department' WHEN 1 THEN 'faculty' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       grade_year, faculty_name, dept_id, count(*) AS grade_count, count(DISTINCT student_id) AS student_count,
       avg(w) AS average, count(*) FILTER (final_exam < 40 OR w < 50) AS fail_count
FROM placed
GROUP BY ROLLUP (grade_year, faculty_name, dept_id)
