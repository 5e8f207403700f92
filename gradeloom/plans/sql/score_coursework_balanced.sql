WITH work AS (
  SELECT student_id, course_id, s.kind, sum(score) AS total, count(score) AS n
  FROM coursework_scores s JOIN coursework USING (work_id)
  WHERE score IS NOT NULL
  GROUP BY ALL
),
parts AS (
  SELECT grade_id, 3 * midterm::BIGINT + 5 * final_exam::BIGINT AS exams,
         coalesce(a.total, 0) AS a_total, coalesce(a.n, 1) AS a_n,
         coalesce(q.total, 0) AS q_total, coalesce(q.n, 1) AS q_n
  FROM grades
  LEFT JOIN (FROM work WHERE kind = 'assignment') a USING (student_id, course_id)
  LEFT JOIN (FROM work WHERE kind = 'quiz') q USING (student_id, course_id)
)
SELECT grade_id, a_total::DOUBLE / a_n AS assignment_mean, q_total::DOUBLE / q_n AS quiz_mean,
       exams / 10 + 0.2 * (assignment_mean + quiz_mean) / 2 AS average,
       CASE WHEN (exams - 500) * a_n * q_n + a_total * q_n + q_total * a_n >= 0 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM parts
