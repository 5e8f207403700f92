WITH changes AS (
  SELECT grade_id, count(DISTINCT update_id) AS applied,
         arg_max(midterm, update_id) AS new_midterm, arg_max(final_exam, update_id) AS new_final
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  GROUP BY grade_id
)
SELECT grade_id, student_id, course_id,
       coalesce(new_midterm, g.midterm) AS midterm, coalesce(new_final, g.final_exam) AS final_exam,
       coalesce(applied, 0) AS update_count, w::DOUBLE AS average,
       CASE WHEN g.final_exam < 40 OR w < 50 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT *, 0.4 * midterm + 0.6 * final_exam AS w FROM grades) g LEFT JOIN changes USING (grade_id)
