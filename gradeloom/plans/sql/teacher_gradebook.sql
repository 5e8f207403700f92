SELECT teacher_id, grade_id, student_id, first_name, last_name, course_name, midterm, final_exam,
       (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
       CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT DISTINCT * FROM teacher_courses)
JOIN courses USING (course_id)
JOIN grades USING (course_id)
JOIN students USING (student_id)
