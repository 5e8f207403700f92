WITH exams AS (
  SELECT student_id, avg(0.4 * midterm + 0.6 * final_exam) AS exam_average,
         sum(0.4 * midterm + 0.6 * final_exam - 50) < 0 AS weak_exams
  FROM grades
  GROUP BY student_id
),
work AS (
  SELECT student_id, avg(score) AS coursework_average, sum(score::BIGINT - 50) < 0 AS weak_coursework
  FROM coursework_scores
  GROUP BY student_id
),
absences AS (
  SELECT student_id, count(*) AS barred
  FROM attendance
  WHERE 1 - attended::DOUBLE / nullif(total_sessions, 0) > 0.3::DOUBLE
  GROUP BY student_id
)
SELECT student_id, dept_id, exam_average, coursework_average, coalesce(barred, 0) AS barred_courses
FROM students
LEFT JOIN exams USING (student_id)
LEFT JOIN work USING (student_id)
LEFT JOIN absences USING (student_id)
WHERE NOT is_graduated AND (weak_exams OR weak_coursework OR barred > 0)
