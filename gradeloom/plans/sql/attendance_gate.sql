WITH checked AS (
  SELECT DISTINCT submission_id, upload_id,
         1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE AS offends
  FROM grade_submissions LEFT JOIN attendance USING (student_id, course_id)
),
judged AS (
  SELECT *, CASE WHEN offends THEN 'OVER_ABSENCE_LIMIT'
                 WHEN upload_id IN (SELECT upload_id FROM checked WHERE offends) THEN 'BATCH_ABORTED' END AS reason
  FROM checked
)
SELECT submission_id, upload_id, CASE WHEN reason IS NOT NULL THEN 50000 END AS error_code, reason
FROM judged
