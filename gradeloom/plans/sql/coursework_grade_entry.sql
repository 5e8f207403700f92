WITH judged AS (
  SELECT submission_id, student_id, midterm, final_exam,
         CASE WHEN midterm NOT BETWEEN 0 AND 100 OR final_exam NOT BETWEEN 0 AND 100 THEN 50001
              WHEN 1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE THEN 50000
              WHEN student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students) THEN 547
              WHEN course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses) THEN 547
         END AS error_code
  FROM (SELECT DISTINCT * FROM grade_submissions) LEFT JOIN attendance USING (student_id, course_id)
),
means AS (
  SELECT student_id, avg(score) FILTER (kind = 'assignment') AS a, avg(score) FILTER (kind = 'quiz') AS q
  FROM coursework_scores
  GROUP BY student_id
)
SELECT submission_id, error_code,
       CASE WHEN error_code IS NULL
            THEN 0.3 * midterm + 0.5 * final_exam + coalesce(a, 0) + 0.1 * coalesce(q, 0) END AS average,
       CASE WHEN error_code IS NOT NULL THEN NULL
            WHEN 0.3 * midterm + 0.5 * final_exam >= 40 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM judged LEFT JOIN means USING (student_id)
