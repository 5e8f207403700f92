SELECT student_id, count(*) AS course_count, count(attended) AS recorded_count,
       sum(attended)::BIGINT AS attended_total
FROM attendance
GROUP BY student_id
