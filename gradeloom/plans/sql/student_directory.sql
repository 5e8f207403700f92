SELECT student_id, first_name, last_name, dept_name, faculty_name
FROM students JOIN departments USING (dept_id)
