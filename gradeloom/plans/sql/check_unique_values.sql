WITH held(table_name, text_value, student_id, course_id, id) AS (
  SELECT 'departments', dept_name, NULL::BIGINT, NULL::BIGINT, dept_id FROM departments
  UNION ALL SELECT 'logins', user_name, NULL, NULL, user_id FROM logins
  UNION ALL SELECT 'coursework', title, NULL, NULL, work_id FROM coursework WHERE kind = 'assignment'
  UNION ALL SELECT 'grades', NULL, student_id, course_id, grade_id FROM grades
  UNION ALL SELECT 'enrollments', NULL, student_id, course_id, enrollment_id FROM enrollments
)
SELECT table_name, text_value, student_id, course_id, count(*) AS row_count, min(id) AS first_id
FROM held
GROUP BY ALL
HAVING count(*) > 1
