-- A department's students whose mean exam score reaches a minimum.
CREATE OR REPLACE TEMPORARY FUNCTION department_achievers(department BIGINT, minimum DECIMAL(12, 6))
RETURNS TABLE (
  student_id BIGINT, first_name STRING, last_name STRING, dept_id BIGINT, dept_name STRING,
  average DOUBLE, status STRING
)
RETURN
  SELECT student_id, first_name, last_name, dept_id, dept_name,
         tenths_sum / (10 * scored_count),
         CASE WHEN tenths_sum >= 10 * {pass_mark} * scored_count THEN 'PASS' ELSE 'FAIL' END
  FROM students
  JOIN departments USING (dept_id)
  JOIN (
    SELECT student_id, sum(tenths) AS tenths_sum, count(tenths) AS scored_count
    FROM scored_grades
    WHERE tenths IS NOT NULL
    GROUP BY student_id
  ) USING (student_id)
  WHERE dept_id = department AND tenths_sum >= 10 * minimum * scored_count
