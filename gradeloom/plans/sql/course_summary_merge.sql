WITH changes AS (
  SELECT grade_id, arg_max(midterm, update_id) AS new_midterm, arg_max(final_exam, update_id) AS new_final
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  GROUP BY grade_id
),
corrected AS (
  SELECT g.* REPLACE (coalesce(new_midterm, midterm) AS midterm, coalesce(new_final, final_exam) AS final_exam)
  FROM grades g LEFT JOIN changes USING (grade_id)
)
SELECT course_id, count(*) AS grade_count, count(w) AS scored_count, avg(w) AS average,
       count(*) FILTER (final_exam < 40 OR w < 50) AS fail_count
FROM (SELECT *, 0.4 * midterm + 0.6 * final_exam AS w FROM corrected)
WHERE graded_on IS NULL OR graded_on >= DATE '2021-07-01'
GROUP BY course_id
