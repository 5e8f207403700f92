SELECT * FROM grades SEMI JOIN grade_submissions USING (student_id, course_id)
