WITH entered AS (
  SELECT student_id, course_id, midterm, final_exam,
         CASE WHEN submitted_at < TIMESTAMP '2026-01-01' THEN 1 ELSE 2 END AS arrival
  FROM grade_submissions
  SEMI JOIN enrollments USING (student_id, course_id)
  ANTI JOIN grades USING (student_id, course_id)
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY arrival, submission_id) = 1
),
counted AS (
  SELECT unnest(['student', 'course']) AS entity, unnest([student_id, course_id]) AS entity_id,
         final_exam, 0.4 * midterm + 0.6 * final_exam AS w, arrival
  FROM (SELECT student_id, course_id, midterm, final_exam, 0 AS arrival FROM grades UNION ALL FROM entered)
)
SELECT delivery, entity, entity_id, count(*) AS grade_count, count(*) FILTER (arrival > 0) AS entered_count,
       count(*) FILTER (final_exam < 40 OR w < 50) AS fail_count, avg(w) AS average
FROM counted JOIN (VALUES (1), (2)) deliveries(delivery) ON arrival <= delivery
GROUP BY ALL
