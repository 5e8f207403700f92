SELECT grade_id, first_name, last_name, course_name
FROM grades JOIN students USING (student_id) JOIN courses USING (course_id)
