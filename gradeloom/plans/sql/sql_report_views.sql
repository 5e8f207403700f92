WITH means AS (
  SELECT student_id, dept_id, avg(0.4 * midterm + 0.6 * final_exam) AS average
  FROM grades JOIN enrollments USING (student_id, course_id) JOIN students USING (student_id)
  GROUP BY student_id, dept_id
)
SELECT dept_id, count(*) AS student_count, min(average) AS lowest_average, avg(average) AS mean_average,
       max(average) AS highest_average
FROM means
GROUP BY dept_id
