WITH taken AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE course_id IS NOT NULL),
attempts AS (
  SELECT *, 0.4 * midterm + 0.6 * final_exam AS w
  FROM grades
  WHERE midterm BETWEEN 0 AND 100 AND final_exam BETWEEN 0 AND 100
),
standing AS (
  SELECT student_id, registered_on,
         count(DISTINCT course_id) FILTER (final_exam >= 40 AND w >= 50) AS passed_courses,
         count(DISTINCT course_id) - passed_courses AS open_courses,
         avg(w) AS average, sum(w - 50) AS surplus
  FROM students LEFT JOIN taken USING (student_id) LEFT JOIN attempts USING (student_id, course_id)
  WHERE NOT is_graduated
  GROUP BY student_id, registered_on
)
SELECT student_id, passed_courses, open_courses, average,
       CASE WHEN registered_on IS NULL THEN 'NO_REGISTRATION_DATE'
            WHEN registered_on > DATE '2023-07-01' THEN 'TOO_EARLY'
            WHEN open_courses > 0 THEN 'OPEN_COURSES'
            WHEN passed_courses < 6 THEN 'TOO_FEW_COURSES'
            WHEN surplus >= 0 THEN 'GRADUATES'
            ELSE 'LOW_AVERAGE' END AS decision,
       decision = 'GRADUATES' AS is_graduated
FROM standing
