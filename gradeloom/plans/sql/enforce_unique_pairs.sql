WITH entered(table_name, row_id, student_id, course_id) AS (
  SELECT 'grades', grade_id, student_id, course_id FROM grades
  UNION ALL SELECT 'enrollments', enrollment_id, student_id, course_id FROM enrollments
)
SELECT *, min(row_id) OVER (PARTITION BY table_name, student_id, course_id) AS kept_id
FROM entered
QUALIFY row_id <> kept_id
