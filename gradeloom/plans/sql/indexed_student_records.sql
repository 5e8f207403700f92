WITH enrolled AS (
  SELECT student_id, course_id, count(*) AS enrollment_count, min(enrolled_on) AS first_enrolled_on
  FROM enrollments SEMI JOIN grade_submissions USING (student_id)
  WHERE course_id IS NOT NULL
  GROUP BY ALL
),
graded AS (SELECT student_id, course_id, count(*) AS n, max(grade_id) AS last_grade_id FROM grades GROUP BY ALL),
scores AS (SELECT grade_id AS last_grade_id, 0.4 * midterm + 0.6 * final_exam AS w FROM grades)
SELECT enrolled.*, coalesce(n, 0) AS grade_count, last_grade_id, w::DOUBLE AS average,
       CASE WHEN w IS NULL THEN 'NOT_GRADED' WHEN w >= 50 THEN 'PASS' ELSE 'FAIL' END AS status
FROM enrolled LEFT JOIN graded USING (student_id, course_id) LEFT JOIN scores USING (last_grade_id)
