WITH checked AS (
  SELECT DISTINCT submission_id, upload_id,
         NOT EXISTS (FROM enrollments e WHERE e.student_id = s.student_id AND e.course_id = s.course_id) AS offends
  FROM grade_submissions s
),
judged AS (
  SELECT *, CASE WHEN offends THEN 'NOT_ENROLLED'
                 WHEN upload_id IN (SELECT upload_id FROM checked WHERE offends) THEN 'BATCH_ABORTED' END AS reason
  FROM checked
)
SELECT submission_id, upload_id, CASE WHEN reason IS NOT NULL THEN 50000 END AS error_code, reason
FROM judged
