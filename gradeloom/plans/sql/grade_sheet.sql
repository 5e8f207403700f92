SELECT grade_id, first_name, last_name, course_name, midterm, final_exam,
       (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average
FROM grades JOIN students USING (student_id) JOIN courses USING (course_id)
