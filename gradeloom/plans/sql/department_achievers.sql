SELECT student_id, first_name, last_name, dept_id, dept_name,
       avg(0.4 * midterm + 0.6 * final_exam) AS average,
       CASE WHEN sum(0.4 * midterm + 0.6 * final_exam - 50) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM students JOIN departments USING (dept_id) JOIN grades USING (student_id)
GROUP BY student_id, first_name, last_name, dept_id, dept_name
HAVING sum(0.4 * midterm + 0.6 * final_exam - 45) >= 0
