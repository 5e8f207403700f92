SELECT enrollment_id, grade_id, e.student_id, first_name, last_name, dept_name, e.course_id, course_name,
       coalesce(g.midterm::VARCHAR, '-') AS midterm,
       coalesce(g.final_exam::VARCHAR, '-') AS final_exam,
       CASE WHEN w IS NULL THEN 'NOT_GRADED' WHEN w >= 50 THEN 'PASS' ELSE 'FAIL' END AS status,
       w::DOUBLE AS average
FROM enrollments e
JOIN students s ON s.student_id = e.student_id
JOIN departments d ON d.dept_id = s.dept_id
JOIN courses c ON c.course_id = e.course_id
LEFT JOIN (SELECT *, 0.4 * midterm + 0.6 * final_exam AS w FROM grades) g
  ON g.student_id = e.student_id AND g.course_id = e.course_id
