WITH held AS (SELECT *, unnest(role_names) AS role_name FROM logins)
SELECT user_id, user_name, 'NO_ROLE' AS problem FROM logins ANTI JOIN held USING (user_id)
UNION
SELECT user_id, user_name, 'UNKNOWN_ROLE'
FROM held
WHERE role_name IS NULL OR role_name NOT IN ('student', 'teacher', 'department_head')
UNION
SELECT user_id, user_name, 'STUDENT_NOT_ON_RECORD'
FROM held ANTI JOIN students USING (student_id)
WHERE role_name = 'student'
UNION
SELECT user_id, user_name, 'TEACHER_WITHOUT_COURSE'
FROM held ANTI JOIN teacher_courses USING (teacher_id)
WHERE role_name = 'teacher'
UNION
SELECT user_id, user_name, 'HEAD_WITHOUT_DEPARTMENT'
FROM held ANTI JOIN departments ON dept_id = head_dept_id
WHERE role_name = 'department_head'
