SELECT * FROM grades WHERE student_id = 5000
