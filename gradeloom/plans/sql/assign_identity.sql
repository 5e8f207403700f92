SELECT enrollment_id, row_number() OVER (ORDER BY enrolled_on NULLS LAST, enrollment_id) AS new_id
FROM enrollments
