SELECT grade_id, g.student_id, g.course_id, dept_name, faculty_name, course_name,
       year(graded_on)::INT AS grade_year,
       (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
       CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status,
       EXISTS (FROM enrollments e WHERE e.student_id = g.student_id AND e.course_id = g.course_id) AS is_enrolled,
       (1 - attended::DOUBLE / nullif(total_sessions, 0)) * 100 AS absence_pct
FROM grades g
LEFT JOIN students s ON s.student_id = g.student_id
LEFT JOIN departments d ON d.dept_id = s.dept_id
LEFT JOIN courses c ON c.course_id = g.course_id
LEFT JOIN attendance a ON a.student_id = g.student_id AND a.course_id = g.course_id
