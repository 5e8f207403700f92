SELECT course_id, count(*) AS work_count, count(*) - count(*) FILTER (weight_pct > 0) AS unweighted_count,
       sum(coalesce(weight_pct, 0))::BIGINT AS total_weight
FROM coursework
WHERE course_id IS NOT NULL
GROUP BY course_id
HAVING total_weight <> 100 OR unweighted_count > 0
