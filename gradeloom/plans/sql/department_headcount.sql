SELECT dept_name, count(*) AS student_count
FROM students JOIN departments USING (dept_id)
GROUP BY dept_name
