WITH entered AS (
  SELECT *
  FROM grade_submissions
  SEMI JOIN enrollments USING (student_id, course_id)
  ANTI JOIN grades USING (student_id, course_id)
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY submission_id) = 1
),
all_grades AS (
  SELECT student_id, graded_on, false AS is_new FROM grades
  UNION ALL SELECT student_id, submitted_at::DATE, true FROM entered
)
SELECT year(graded_on)::INT AS grade_year, dept_id, count(*) AS grade_count,
       count(*) FILTER (is_new) AS added_count, max(graded_on) AS latest_on
FROM all_grades LEFT JOIN students USING (student_id)
GROUP BY ALL
