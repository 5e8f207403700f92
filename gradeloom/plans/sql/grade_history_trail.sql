SELECT row_number() OVER (ORDER BY update_id) AS history_id, update_id, grade_id, old_average, changed_by,
       coalesce(changed_at, TIMESTAMP '2026-07-01') AS changed_at
FROM (SELECT DISTINCT * FROM grade_updates)
JOIN (SELECT grade_id, (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS old_average FROM grades) USING (grade_id)
WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
