WITH taking AS (
  SELECT DISTINCT student_id, course_id FROM coursework_scores JOIN coursework USING (work_id)
)
SELECT student_id, course_id, count(*) AS work_count, count(score) AS scored_count,
       sum(coalesce(weight_pct::BIGINT * score, 0))::DOUBLE / nullif(sum(weight_pct), 0) AS weighted_score
FROM taking JOIN coursework USING (course_id) LEFT JOIN coursework_scores USING (student_id, work_id)
GROUP BY student_id, course_id
