SELECT course_name,
       avg(CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 0 ELSE 100 END) AS pass_pct
FROM grades JOIN courses USING (course_id)
GROUP BY course_name
