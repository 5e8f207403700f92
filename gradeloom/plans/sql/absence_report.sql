SELECT student_id, course_id, first_name, last_name, course_name, attended, total_sessions,
       (1 - attended::DOUBLE / nullif(total_sessions, 0)) * 100 AS absence_pct
FROM attendance JOIN students USING (student_id) JOIN courses USING (course_id)
WHERE 1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE
