WITH applied AS (
  SELECT DISTINCT *
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
),
images AS (
  SELECT changed_by,
         coalesce(last_value(u.midterm IGNORE NULLS) OVER earlier, g.midterm) AS old_midterm,
         coalesce(last_value(u.final_exam IGNORE NULLS) OVER earlier, g.final_exam) AS old_final,
         coalesce(u.midterm, old_midterm) AS new_midterm,
         coalesce(u.final_exam, old_final) AS new_final
  FROM applied u JOIN grades g USING (grade_id)
  WINDOW earlier AS (PARTITION BY grade_id ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
effects AS (
  SELECT changed_by,
         0.4 * old_midterm + 0.6 * old_final AS old_w, (old_final < 40 OR old_w < 50) IS TRUE AS old_fails,
         0.4 * new_midterm + 0.6 * new_final AS new_w, (new_final < 40 OR new_w < 50) IS TRUE AS new_fails
  FROM images
)
SELECT changed_by, count(*) AS correction_count,
       count(*) FILTER (new_w > old_w) AS raised_count, count(*) FILTER (new_w < old_w) AS lowered_count,
       count(*) FILTER (old_fails AND NOT new_fails) AS fail_to_pass_count,
       count(*) FILTER (new_fails AND NOT old_fails) AS pass_to_fail_count,
       coalesce(sum(new_w - old_w), 0)::DOUBLE AS net_points
FROM effects
GROUP BY changed_by
