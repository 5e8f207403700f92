WITH passed AS (
  SELECT DISTINCT student_id, course_id
  FROM grades JOIN enrollments USING (student_id, course_id) JOIN courses USING (course_id)
  WHERE midterm BETWEEN 0 AND 100 AND final_exam BETWEEN 40 AND 100 AND 0.4 * midterm + 0.6 * final_exam >= 50
),
graduates AS (
  SELECT student_id
  FROM students s JOIN study_plans p USING (student_id)
  WHERE NOT is_graduated AND curriculum_id IS NOT NULL
    AND NOT EXISTS (
      FROM compulsory_courses c
      WHERE c.curriculum_id = p.curriculum_id AND c.course_id IS NOT NULL
        AND NOT EXISTS (FROM passed x WHERE x.student_id = s.student_id AND x.course_id = c.course_id))
    AND required_credits <= (
      SELECT coalesce(sum(credits), 0) FROM passed x JOIN course_credits USING (course_id)
      WHERE x.student_id = s.student_id)
),
placed AS (
  SELECT grade_id, student_id, graded_on, is_graduated,
         coalesce(student_id IN (FROM graduates), false) AS newly_graduated
  FROM grades LEFT JOIN students USING (student_id)
)
SELECT grade_id, student_id,
       CASE WHEN graded_on < DATE '2020-07-01' THEN 'archive'
            WHEN graded_on >= DATE '2023-07-01' AND NOT is_graduated THEN 'hot' ELSE 'cold' END AS old_tier,
       CASE WHEN graded_on < DATE '2021-07-01' THEN 'archive'
            WHEN graded_on >= DATE '2024-07-01' AND NOT is_graduated AND NOT newly_graduated THEN 'hot'
            ELSE 'cold' END AS new_tier,
       newly_graduated
FROM placed
