SELECT student_id, course_id, attended, total_sessions,
       (1 - attended::DOUBLE / nullif(total_sessions, 0)) * 100 AS absence_pct
FROM attendance SEMI JOIN grade_submissions USING (student_id, course_id)
WHERE 1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE
