WITH attempts AS (
  SELECT student_id, course_id, 0.4 * midterm + 0.6 * final_exam AS w, final_exam < 40 OR w < 50 AS failed,
         row_number() OVER (PARTITION BY student_id, course_id ORDER BY grade_id) AS attempt,
         count(*) OVER (PARTITION BY student_id, course_id) AS attempt_count
  FROM grades
  WHERE midterm BETWEEN 0 AND 100 AND final_exam BETWEEN 0 AND 100
)
SELECT course_id, count(*) AS retaker_count, count(*) FILTER (earliest.failed) AS failed_first_count,
       count(*) FILTER (earliest.failed AND NOT latest.failed) AS recovered_count,
       avg(latest.w - earliest.w) AS mean_gain
FROM attempts earliest JOIN attempts latest USING (student_id, course_id)
WHERE earliest.attempt = 1 AND latest.attempt > 1 AND latest.attempt = latest.attempt_count
GROUP BY course_id
