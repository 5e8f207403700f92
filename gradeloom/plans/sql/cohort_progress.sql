WITH members AS (
  SELECT student_id, dept_id, year(registered_on)::INT AS intake_year,
         count(*) OVER (PARTITION BY dept_id, year(registered_on)) AS cohort_size
  FROM students
  WHERE registered_on IS NOT NULL
)
SELECT dept_id, intake_year, year(graded_on)::INT AS grade_year, cohort_size,
       count(DISTINCT student_id) AS active_count, avg(0.4 * midterm + 0.6 * final_exam) AS average
FROM members JOIN grades USING (student_id)
WHERE graded_on IS NOT NULL
GROUP BY ALL
