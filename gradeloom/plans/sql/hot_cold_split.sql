SELECT g.*, CASE WHEN graded_on >= DATE '2024-07-01' AND NOT is_graduated THEN 'hot' ELSE 'cold' END AS tier
FROM grades g LEFT JOIN students s ON s.student_id = g.student_id
