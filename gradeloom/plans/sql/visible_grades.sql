WITH rights AS (
  SELECT user_id, grade_id, 'student' AS role_name, role_names
  FROM logins JOIN grades USING (student_id)
  UNION ALL
  SELECT user_id, grade_id, 'teacher', role_names
  FROM logins JOIN teacher_courses USING (teacher_id) JOIN grades USING (course_id)
  UNION ALL
  SELECT user_id, grade_id, 'department_head', role_names
  FROM logins JOIN students s ON s.dept_id = head_dept_id JOIN grades g ON g.student_id = s.student_id
)
SELECT user_id, grade_id, bool_or(role_name = 'student') AS as_student,
       bool_or(role_name = 'teacher') AS as_teacher, bool_or(role_name = 'department_head') AS as_head
FROM rights
WHERE list_contains(role_names, role_name)
GROUP BY user_id, grade_id
