WITH visible AS (
  SELECT user_name, grade_id FROM logins JOIN grades USING (student_id) WHERE list_contains(role_names, 'student')
  UNION
  SELECT user_name, grade_id FROM logins JOIN teacher_courses USING (teacher_id) JOIN grades USING (course_id)
  WHERE list_contains(role_names, 'teacher')
  UNION
  SELECT user_name, grade_id
  FROM logins JOIN students s ON s.dept_id = head_dept_id JOIN grades g ON g.student_id = s.student_id
  WHERE list_contains(role_names, 'department_head')
)
SELECT user_name, count(grade_id) AS grade_count, count(DISTINCT student_id) AS student_count,
       count(DISTINCT course_id) AS course_count, avg(0.4 * midterm + 0.6 * final_exam) AS average
FROM (SELECT DISTINCT user_name FROM logins WHERE user_name IS NOT NULL)
LEFT JOIN visible USING (user_name)
LEFT JOIN grades USING (grade_id)
GROUP BY user_name
