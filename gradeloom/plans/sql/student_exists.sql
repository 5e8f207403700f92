SELECT asked.id::BIGINT AS student_id, count(s.student_id) AS student_count
FROM (VALUES (5000), (5001), (95000)) asked(id) LEFT JOIN students s ON s.student_id = asked.id
GROUP BY asked.id
