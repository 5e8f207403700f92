WITH scored AS (
  SELECT *, (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
         CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
  FROM grades
)
SELECT d.dept_id, s.student_id, grade_id, dept_name, first_name, last_name, course_name, average, status
FROM departments d
LEFT JOIN students s ON s.dept_id = d.dept_id
LEFT JOIN scored g ON g.student_id = s.student_id
LEFT JOIN courses c ON c.course_id = g.course_id
