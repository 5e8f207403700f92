WITH applied AS (
  SELECT DISTINCT *
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
),
images AS (
  SELECT update_id, changed_by, changed_at,
         regexp_replace((0.4 * g.midterm + 0.6 * g.final_exam)::VARCHAR, '\.0$', '') AS stored,
         coalesce(last_value(u.midterm IGNORE NULLS) OVER earlier, g.midterm) AS old_midterm,
         coalesce(last_value(u.final_exam IGNORE NULLS) OVER earlier, g.final_exam) AS old_final,
         coalesce(u.midterm, old_midterm) AS new_midterm,
         coalesce(u.final_exam, old_final) AS new_final
  FROM applied u JOIN grades g USING (grade_id)
  WINDOW earlier AS (PARTITION BY grade_id ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_number() OVER (ORDER BY update_id) AS log_id, update_id,
       'grades' AS table_name, 'UPDATE' AS operation,
       format('Vize: {}- Final: {}- Ortalama: {}', old_midterm, old_final, stored) AS old_value,
       format('Vize: {}- Final: {}- Ortalama: {}', new_midterm, new_final, stored) AS new_value,
       changed_by AS user_name, coalesce(changed_at::DATE, DATE '2026-07-01') AS logged_on
FROM images
