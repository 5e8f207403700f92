SELECT grade_id, first_name, last_name, course_name,
       (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
       CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
FROM grades JOIN students USING (student_id) JOIN courses USING (course_id)
ORDER BY grade_id
LIMIT 10
