WITH changes AS (
  SELECT grade_id, arg_max(midterm, update_id) AS new_midterm, arg_max(final_exam, update_id) AS new_final
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  GROUP BY grade_id
),
corrected AS (
  SELECT g.* REPLACE (coalesce(new_midterm, midterm) AS midterm, coalesce(new_final, final_exam) AS final_exam)
  FROM grades g LEFT JOIN changes USING (grade_id)
),
old_scores(grade_id, old_average, old_status) AS (
  SELECT grade_id, (0.4 * midterm + 0.6 * final_exam)::DOUBLE,
         CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END
  FROM grades
),
new_scores(grade_id, new_average, new_status) AS (
  SELECT grade_id, (0.4 * midterm + 0.6 * final_exam)::DOUBLE,
         CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END
  FROM corrected
)
SELECT *
FROM old_scores JOIN new_scores USING (grade_id)
WHERE old_average IS DISTINCT FROM new_average OR old_status <> new_status
