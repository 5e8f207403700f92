WITH standing AS (
  SELECT s.dept_id, student_id, sum(0.4 * midterm + 0.6 * final_exam) AS total,
         count(0.4 * midterm + 0.6 * final_exam) AS n, count(c.course_id) AS line_count
  FROM students s JOIN grades g USING (student_id) LEFT JOIN courses c ON c.course_id = g.course_id
  GROUP BY s.dept_id, student_id
),
requests AS (SELECT dept_id, unnest([50, 70, 85]) AS min_average FROM departments)
SELECT r.dept_id, min_average, count(student_id) AS achiever_count,
       coalesce(sum(line_count), 0)::BIGINT AS transcript_lines
FROM requests r LEFT JOIN standing s ON s.dept_id = r.dept_id AND total >= min_average * n
GROUP BY r.dept_id, min_average
