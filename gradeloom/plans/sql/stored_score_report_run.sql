WITH accepted AS (
  SELECT s.*
  FROM (SELECT DISTINCT * FROM grade_submissions) s LEFT JOIN attendance USING (student_id, course_id)
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
    AND (1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE) IS NOT TRUE
    AND (student_id IS NULL OR student_id IN (SELECT student_id FROM students))
    AND (course_id IS NULL OR course_id IN (SELECT course_id FROM courses))
),
means AS (
  SELECT student_id, avg(score) FILTER (kind = 'assignment') AS a, avg(score) FILTER (kind = 'quiz') AS q
  FROM coursework_scores
  GROUP BY student_id
),
stored AS (
  SELECT grade_id, student_id, course_id, (0.4 * midterm + 0.6 * final_exam)::DOUBLE AS average,
         CASE WHEN final_exam < 40 OR 0.4 * midterm + 0.6 * final_exam < 50 THEN 'FAIL' ELSE 'PASS' END AS status
  FROM grades
  UNION ALL
  SELECT (SELECT coalesce(max(grade_id), 0) FROM grades) + row_number() OVER (ORDER BY submission_id),
         student_id, course_id, 0.3 * midterm + 0.5 * final_exam + coalesce(a, 0) + 0.1 * coalesce(q, 0),
         CASE WHEN 3 * midterm + 5 * final_exam >= 400 THEN 'PASS' ELSE 'FAIL' END
  FROM accepted LEFT JOIN means USING (student_id)
)
SELECT grade_id, student_id, first_name || ' ' || last_name AS student, course_name, average, status
FROM stored JOIN students USING (student_id) JOIN courses USING (course_id)
