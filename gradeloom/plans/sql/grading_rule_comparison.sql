SELECT year(graded_on)::INT AS grade_year,
       CASE WHEN w IS NULL THEN 'NOT_GRADED' WHEN w >= 50 THEN 'PASS' ELSE 'FAIL' END AS transcript_status,
       CASE WHEN final_exam < 40 OR w < 50 THEN 'FAIL' ELSE 'PASS' END AS entry_status,
       CASE WHEN 0.3 * midterm + 0.5 * final_exam >= 40 THEN 'PASS' ELSE 'FAIL' END AS coursework_status,
       count(*) AS grade_count
FROM (SELECT *, 0.4 * midterm + 0.6 * final_exam AS w FROM grades)
GROUP BY ALL
