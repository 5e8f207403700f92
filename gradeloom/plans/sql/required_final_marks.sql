WITH trials AS (
  SELECT *, unnest(range(101))::INT AS tried_final
  FROM grades LEFT JOIN attendance USING (student_id, course_id)
  WHERE midterm BETWEEN 0 AND 100 AND final_exam IS NULL
)
SELECT grade_id, student_id, course_id, midterm, min(tried_final) AS required_final,
       (1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE) IS TRUE AS is_barred
FROM trials
WHERE tried_final >= 40 AND 0.4 * midterm + 0.6 * tried_final >= 50
GROUP BY ALL
