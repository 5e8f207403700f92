WITH changes AS (
  SELECT grade_id, max(update_id) AS last_update_id,
         arg_max(midterm, update_id) AS new_midterm, arg_max(final_exam, update_id) AS new_final
  FROM grade_updates
  WHERE changed_at < TIMESTAMP '2024-01-01'
    AND coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  GROUP BY grade_id
)
SELECT grade_id, student_id, course_id, coalesce(new_midterm, midterm) AS midterm,
       coalesce(new_final, final_exam) AS final_exam, last_update_id
FROM grades LEFT JOIN changes USING (grade_id)
WHERE graded_on < DATE '2024-01-01'
