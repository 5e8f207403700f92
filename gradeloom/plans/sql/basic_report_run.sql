WITH placed AS (FROM students JOIN departments USING (dept_id)),
named AS (SELECT grade_id FROM grades JOIN students USING (student_id) JOIN courses USING (course_id)),
names AS (
  SELECT sum(0.4 * midterm + 0.6 * final_exam - 50) < 0 AS failing
  FROM grades JOIN students USING (student_id)
  GROUP BY first_name, last_name
)
SELECT 'student_directory' AS report, count(*) AS row_count FROM placed
UNION ALL SELECT 'department_headcount', count(*) FROM (SELECT DISTINCT dept_name FROM placed)
UNION ALL SELECT 'student_courses', count(*) FROM named
UNION ALL SELECT 'grade_sheet', count(*) FROM named
UNION ALL SELECT 'student_averages', count(*) FROM names
UNION ALL SELECT 'student_standing', count(*) FROM names
UNION ALL SELECT 'failing_students', count(*) FROM names WHERE failing
UNION ALL SELECT 'top_student', least(count(*), 1) FROM names
UNION ALL SELECT 'busiest_student', least(count(*), 1) FROM names
