WITH entered AS (
  SELECT *
  FROM grade_submissions
  SEMI JOIN enrollments USING (student_id, course_id)
  ANTI JOIN grades USING (student_id, course_id)
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY submission_id) = 1
),
changes AS (
  SELECT grade_id, arg_max(midterm, update_id) AS new_midterm, arg_max(final_exam, update_id) AS new_final
  FROM grade_updates
  WHERE coalesce(midterm, 0) BETWEEN 0 AND 100 AND coalesce(final_exam, 0) BETWEEN 0 AND 100
  GROUP BY grade_id
),
corrected AS (
  SELECT g.* REPLACE (coalesce(new_midterm, midterm) AS midterm, coalesce(new_final, final_exam) AS final_exam)
  FROM grades g LEFT JOIN changes USING (grade_id)
),
all_grades AS (
  SELECT midterm, final_exam, graded_on, false AS is_new FROM corrected
  UNION ALL SELECT midterm, final_exam, submitted_at::DATE, true FROM entered
)
SELECT CASE WHEN graded_on < DATE '2021-07-01' THEN 'archive' ELSE 'live' END AS store,
       year(graded_on)::INT AS grade_year, count(*) AS grade_count,
       count(*) FILTER (is_new) AS entered_count, avg(0.4 * midterm + 0.6 * final_exam) AS average
FROM all_grades
GROUP BY ALL
