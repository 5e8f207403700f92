SELECT student_id, count(*) AS grade_count, avg(0.4 * midterm + 0.6 * final_exam) AS average,
       CASE WHEN sum(0.4 * midterm + 0.6 * final_exam - 50) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       max(graded_on) AS last_graded_on
FROM grades
WHERE student_id IS NOT NULL
GROUP BY student_id
