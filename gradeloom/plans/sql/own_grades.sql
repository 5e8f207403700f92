SELECT user_id, grade_id, user_name, student_id, course_name, midterm, final_exam,
       (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
       CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
FROM logins JOIN students USING (student_id) JOIN grades USING (student_id) JOIN courses USING (course_id)
