WITH placed AS (SELECT student_id FROM students JOIN departments USING (dept_id)),
achievers AS (
  SELECT student_id
  FROM placed JOIN grades USING (student_id)
  GROUP BY student_id
  HAVING sum(0.4 * midterm + 0.6 * final_exam - 45) >= 0
)
SELECT 'enrollment_transcripts' AS report, count(*) AS row_count
FROM enrollments
JOIN placed USING (student_id)
JOIN courses USING (course_id)
LEFT JOIN grades USING (student_id, course_id)
UNION ALL SELECT 'department_performance', count(*) FROM (SELECT DISTINCT dept_name FROM departments)
UNION ALL SELECT 'course_analysis', count(*) FROM (SELECT DISTINCT course_name FROM courses)
UNION ALL SELECT 'department_achievers', count(*) FROM achievers
UNION ALL
SELECT 'enrolled_student_averages', count(DISTINCT student_id)
FROM grades JOIN enrollments USING (student_id, course_id) JOIN students USING (student_id)
