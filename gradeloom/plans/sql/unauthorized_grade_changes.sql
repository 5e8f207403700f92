SELECT update_id, u.grade_id, changed_by, reason,
       CASE WHEN EXISTS (FROM logins WHERE user_name = changed_by) THEN 'OUT_OF_SCOPE'
            ELSE 'UNKNOWN_USER' END AS finding
FROM (SELECT DISTINCT * FROM grade_updates) u
JOIN grades g ON g.grade_id = u.grade_id
LEFT JOIN students s ON s.student_id = g.student_id
WHERE NOT EXISTS (
        FROM logins JOIN teacher_courses t USING (teacher_id)
        WHERE user_name = changed_by AND list_contains(role_names, 'teacher') AND t.course_id = g.course_id
      )
  AND NOT EXISTS (
        FROM logins
        WHERE user_name = changed_by AND list_contains(role_names, 'department_head')
          AND head_dept_id = s.dept_id
      )
