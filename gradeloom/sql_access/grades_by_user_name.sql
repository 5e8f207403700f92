-- The role policy: each user name with, once, every grade that any of its logins may see.
-- Rights are settled per student and per course first, so the joined grades never have to be regrouped.
CREATE OR REPLACE TEMPORARY VIEW grades_by_user_name AS
WITH seen_students AS (
  SELECT user_name, student_id FROM {logins} WHERE array_contains(role_names, 'student')
  UNION
  SELECT l.user_name, s.student_id
  FROM {logins} l JOIN {students} s ON s.dept_id = l.head_dept_id
  WHERE array_contains(l.role_names, 'department_head')
),
seen_courses AS (
  SELECT DISTINCT user_name, course_id
  FROM (SELECT DISTINCT user_name, teacher_id FROM {logins} WHERE array_contains(role_names, 'teacher'))
  JOIN {teacher_courses} USING (teacher_id)
)
SELECT s.user_name, g.*
FROM {grades} g JOIN seen_students s ON s.student_id = g.student_id
WHERE s.user_name IS NOT NULL
UNION ALL
SELECT c.user_name, g.*
FROM {grades} g
JOIN seen_courses c ON c.course_id = g.course_id
ANTI JOIN seen_students s ON s.user_name <=> c.user_name AND s.student_id = g.student_id
WHERE c.user_name IS NOT NULL
