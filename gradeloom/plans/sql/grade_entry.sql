WITH checked AS (
  SELECT *,
         CASE WHEN midterm NOT BETWEEN 0 AND 100 OR final_exam NOT BETWEEN 0 AND 100 THEN 50001
              WHEN NOT EXISTS (FROM enrollments e WHERE e.student_id = s.student_id AND e.course_id = s.course_id)
                THEN 50002
              WHEN EXISTS (FROM grades g WHERE g.student_id = s.student_id AND g.course_id = s.course_id)
                THEN 50003 END AS fault
  FROM (SELECT DISTINCT * FROM grade_submissions) s
),
judged AS (
  SELECT *,
         coalesce(fault, CASE WHEN row_number() OVER same_pair > 1 THEN 50003 END) AS error_code
  FROM checked
  WINDOW same_pair AS (PARTITION BY student_id, course_id, fault ORDER BY submission_id)
),
entered AS (
  SELECT submission_id,
         (SELECT coalesce(max(grade_id), 0) FROM grades) + row_number() OVER (ORDER BY submission_id) AS grade_id,
         (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
         CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
  FROM judged
  WHERE error_code IS NULL
)
SELECT submission_id, student_id, course_id, error_code, grade_id, average, status
FROM judged LEFT JOIN entered USING (submission_id)
