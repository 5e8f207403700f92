SELECT * FROM grades WHERE student_id = 5001 AND course_id = 2
