WITH applied AS (
  SELECT DISTINCT *, CASE WHEN changed_at < TIMESTAMP '2026-01-01' THEN 1 ELSE 2 END AS delivery
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
),
images AS (
  SELECT update_id, delivery, grade_id, changed_by, 0.4 * g.midterm + 0.6 * g.final_exam AS average,
         regexp_replace(average::VARCHAR, '\.0$', '') AS stored,
         coalesce(arg_max(u.midterm, update_id) OVER earlier, g.midterm) AS old_midterm,
         coalesce(arg_max(u.final_exam, update_id) OVER earlier, g.final_exam) AS old_final,
         coalesce(arg_max(u.midterm, update_id) OVER so_far, g.midterm) AS new_midterm,
         coalesce(arg_max(u.final_exam, update_id) OVER so_far, g.final_exam) AS new_final
  FROM applied u JOIN grades g USING (grade_id)
  WINDOW so_far AS (PARTITION BY grade_id ORDER BY delivery, update_id),
         earlier AS (PARTITION BY grade_id ORDER BY delivery, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT update_id, delivery, row_number() OVER (ORDER BY delivery, update_id) AS log_id, grade_id, changed_by,
       average::DOUBLE AS old_average,
       format('Vize: {}- Final: {}- Ortalama: {}', old_midterm, old_final, stored) AS old_value,
       format('Vize: {}- Final: {}- Ortalama: {}', new_midterm, new_final, stored) AS new_value
FROM images
