WITH passed AS (
  SELECT DISTINCT student_id, course_id
  FROM grades JOIN enrollments USING (student_id, course_id) JOIN courses USING (course_id)
  WHERE midterm BETWEEN 0 AND 100 AND final_exam BETWEEN 40 AND 100 AND 0.4 * midterm + 0.6 * final_exam >= 50
),
duties AS (
  SELECT DISTINCT student_id, course_id
  FROM students JOIN study_plans USING (student_id) JOIN compulsory_courses USING (curriculum_id)
  WHERE NOT is_graduated AND course_id IS NOT NULL
)
SELECT course_id, count(*) AS required_count, count(*) - count(passed.student_id) AS outstanding_count
FROM duties LEFT JOIN passed USING (student_id, course_id)
GROUP BY course_id
