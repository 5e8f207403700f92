WITH dated AS (
  SELECT *, 0.4 * midterm + 0.6 * final_exam AS w,
         year(graded_on) || CASE WHEN month(graded_on) <= 6 THEN '-1' ELSE '-2' END AS term
  FROM grades
  WHERE student_id IS NOT NULL AND graded_on IS NOT NULL
),
running AS (SELECT *, avg(w) OVER (PARTITION BY student_id ORDER BY term) AS so_far FROM dated)
SELECT student_id, term, count(*) AS grade_count,
       count(*) FILTER (final_exam < 40 OR w < 50) AS fail_count,
       avg(w) AS term_average, max(so_far) AS cumulative_average
FROM running
GROUP BY student_id, term
