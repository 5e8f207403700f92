WITH mentions(table_name, column_name, missing_id) AS (
  SELECT 'students', 'dept_id', dept_id FROM students
  UNION ALL SELECT 'courses', 'dept_id', dept_id FROM courses
  UNION ALL SELECT 'enrollments', 'student_id', student_id FROM enrollments
  UNION ALL SELECT 'grades', 'student_id', student_id FROM grades
  UNION ALL SELECT 'attendance', 'student_id', student_id FROM attendance
  UNION ALL SELECT 'coursework_scores', 'student_id', student_id FROM coursework_scores
  UNION ALL SELECT 'enrollments', 'course_id', course_id FROM enrollments
  UNION ALL SELECT 'grades', 'course_id', course_id FROM grades
  UNION ALL SELECT 'attendance', 'course_id', course_id FROM attendance
  UNION ALL SELECT 'coursework', 'course_id', course_id FROM coursework
),
known(column_name, missing_id) AS (
  SELECT 'dept_id', dept_id FROM departments
  UNION ALL SELECT 'student_id', student_id FROM students
  UNION ALL SELECT 'course_id', course_id FROM courses
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM mentions ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
