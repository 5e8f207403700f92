SELECT student_id, first_name, last_name, avg(0.4 * midterm + 0.6 * final_exam) AS average
FROM grades JOIN enrollments USING (student_id, course_id) JOIN students USING (student_id)
GROUP BY student_id, first_name, last_name
