SELECT first_name, last_name, avg(0.4 * midterm + 0.6 * final_exam) AS average,
       CASE WHEN sum(0.4 * midterm + 0.6 * final_exam - 50) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM grades JOIN students USING (student_id)
GROUP BY first_name, last_name
