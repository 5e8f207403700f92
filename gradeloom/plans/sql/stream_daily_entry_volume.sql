SELECT submitted_at::DATE AS entry_day, count(*) AS submission_count,
       count(*) FILTER (midterm NOT BETWEEN 0 AND 100 OR final_exam NOT BETWEEN 0 AND 100) AS out_of_range_count,
       count(*) FILTER (midterm IS NULL OR final_exam IS NULL) AS incomplete_count
FROM (SELECT DISTINCT * FROM grade_submissions)
GROUP BY ALL
