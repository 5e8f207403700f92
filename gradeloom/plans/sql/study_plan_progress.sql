WITH passed AS (
  SELECT DISTINCT student_id, course_id
  FROM grades JOIN enrollments USING (student_id, course_id) JOIN courses USING (course_id)
  WHERE midterm BETWEEN 0 AND 100 AND final_exam BETWEEN 40 AND 100 AND 0.4 * midterm + 0.6 * final_exam >= 50
),
progress AS (
  SELECT student_id, curriculum_id, required_credits,
         (SELECT coalesce(sum(credits), 0)::BIGINT FROM passed x JOIN course_credits USING (course_id)
          WHERE x.student_id = s.student_id) AS earned_credits,
         (SELECT count(DISTINCT course_id) FROM compulsory_courses c
          WHERE c.curriculum_id = p.curriculum_id
            AND NOT EXISTS (FROM passed x WHERE x.student_id = s.student_id AND x.course_id = c.course_id)
         ) AS missing_courses
  FROM students s LEFT JOIN study_plans p USING (student_id)
  WHERE NOT is_graduated
)
SELECT student_id, earned_credits, required_credits, missing_courses,
       CASE WHEN curriculum_id IS NULL OR required_credits IS NULL THEN 'NO_PLAN'
            WHEN missing_courses > 0 THEN 'MISSING_COURSES'
            WHEN earned_credits < required_credits THEN 'TOO_FEW_CREDITS'
            ELSE 'GRADUATES' END AS decision
FROM progress
