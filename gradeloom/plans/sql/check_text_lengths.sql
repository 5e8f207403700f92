WITH texts(table_name, column_name, row_id, content, max_length) AS (
  SELECT 'students', 'first_name', student_id, first_name, 20 FROM students
  UNION ALL SELECT 'students', 'last_name', student_id, last_name, 20 FROM students
  UNION ALL SELECT 'departments', 'dept_name', dept_id, dept_name, 50 FROM departments
  UNION ALL SELECT 'departments', 'faculty_name', dept_id, faculty_name, 50 FROM departments
  UNION ALL SELECT 'courses', 'course_name', course_id, course_name, 50 FROM courses
  UNION ALL SELECT 'coursework', 'title', work_id, title, 50 FROM coursework
  UNION ALL SELECT 'logins', 'user_name', user_id, user_name, 50 FROM logins
)
SELECT table_name, column_name, row_id, length(content)::INT AS text_length, max_length
FROM texts
WHERE length(content) > max_length
