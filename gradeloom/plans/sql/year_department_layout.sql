SELECT year(graded_on)::INT AS grade_year, dept_id, count(*) AS grade_count,
       count(DISTINCT g.student_id) AS student_count, avg(0.4 * midterm + 0.6 * final_exam) AS average
FROM grades g LEFT JOIN students s ON s.student_id = g.student_id
GROUP BY ALL
