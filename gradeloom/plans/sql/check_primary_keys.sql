WITH keys AS (
  SELECT 'submission' AS key_name, submission_id AS key_1, NULL::BIGINT AS key_2,
         submission_id IS NULL AS has_null
  FROM grade_submissions
  UNION ALL
  SELECT 'update', update_id, NULL, update_id IS NULL FROM grade_updates
  UNION ALL
  SELECT 'submission_pair', student_id, course_id, student_id IS NULL OR course_id IS NULL
  FROM grade_submissions
)
SELECT key_name, key_1, key_2, CASE WHEN has_null THEN 'NULL_KEY' ELSE 'REPEATED' END AS problem,
       count(*) AS row_count
FROM keys
GROUP BY key_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
