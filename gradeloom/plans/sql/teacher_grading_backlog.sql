WITH pairs AS (
  SELECT student_id, course_id, min(enrolled_on) AS since,
         NOT EXISTS (
           FROM grades g
           WHERE g.student_id = e.student_id AND g.course_id = e.course_id
             AND midterm IS NOT NULL AND final_exam IS NOT NULL
         ) AS waiting
  FROM enrollments e
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL
  GROUP BY student_id, course_id
)
SELECT course_id, teacher_id, count(*) AS enrolled_count, count(*) FILTER (waiting) AS waiting_count,
       min(since) FILTER (waiting) AS waiting_since
FROM pairs LEFT JOIN (SELECT DISTINCT * FROM teacher_courses) USING (course_id)
GROUP BY course_id, teacher_id
HAVING bool_or(waiting)
