-- Departments with their students and grades, then ungraded students, then empty departments.
-- Outer joins would say the same, but Spark could not split a large department over several tasks.
CREATE OR REPLACE TEMPORARY VIEW department_roster AS
SELECT s.dept_id, student_id, grade_id, dept_name, first_name, last_name, course_name, average, status
FROM scored_grades
LEFT JOIN courses USING (course_id)
JOIN students s USING (student_id)
JOIN departments d ON d.dept_id = s.dept_id
UNION ALL
SELECT dept_id, student_id, NULL, dept_name, first_name, last_name, NULL, NULL, NULL
FROM students
ANTI JOIN (SELECT DISTINCT student_id FROM scored_grades) USING (student_id)
JOIN departments USING (dept_id)
UNION ALL
SELECT dept_id, NULL, NULL, dept_name, NULL, NULL, NULL, NULL, NULL
FROM departments
ANTI JOIN (SELECT DISTINCT dept_id FROM students) USING (dept_id)
