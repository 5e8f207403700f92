SELECT student_id, first_name, last_name, count(*) AS course_count
FROM grades JOIN students USING (student_id)
GROUP BY student_id, first_name, last_name
ORDER BY course_count DESC, first_name NULLS FIRST, last_name NULLS FIRST, student_id
LIMIT 1
