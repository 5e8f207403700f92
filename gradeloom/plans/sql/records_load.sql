WITH department_checks AS (
  SELECT *, CASE WHEN length(dept_name) > 50 OR length(faculty_name) > 50 THEN 'TOO_LONG' END AS fault
  FROM departments
),
department_rows AS (
  SELECT dept_id,
         coalesce(fault, CASE WHEN dept_id > min(dept_id) OVER (PARTITION BY fault, dept_name)
                              THEN 'DUPLICATE' END) AS fault
  FROM department_checks
),
loaded_departments AS (SELECT dept_id FROM department_rows WHERE fault IS NULL),
student_rows AS (
  SELECT student_id,
         CASE WHEN length(first_name) > 20 OR length(last_name) > 20 THEN 'TOO_LONG'
              WHEN dept_id IS NOT NULL AND dept_id NOT IN (FROM loaded_departments) THEN 'ORPHAN' END AS fault
  FROM students
),
course_rows AS (
  SELECT course_id,
         CASE WHEN length(course_name) > 50 THEN 'TOO_LONG'
              WHEN dept_id IS NOT NULL AND dept_id NOT IN (FROM loaded_departments) THEN 'ORPHAN' END AS fault
  FROM courses
),
loaded_students AS (SELECT student_id FROM student_rows WHERE fault IS NULL),
loaded_courses AS (SELECT course_id FROM course_rows WHERE fault IS NULL),
facts(table_name, student_id, course_id, off_scale) AS (
  SELECT 'enrollments', student_id, course_id, false FROM enrollments
  UNION ALL SELECT 'attendance', student_id, course_id, false FROM attendance
  UNION ALL SELECT 'coursework_scores', student_id, NULL, score NOT BETWEEN 0 AND 100 FROM coursework_scores
  UNION ALL
  SELECT 'grades', student_id, course_id, midterm NOT BETWEEN 0 AND 100 OR final_exam NOT BETWEEN 0 AND 100
  FROM grades
),
coursework_checks AS (
  SELECT *,
         CASE WHEN length(title) > 50 THEN 'TOO_LONG'
              WHEN course_id IS NOT NULL AND course_id NOT IN (FROM loaded_courses) THEN 'ORPHAN' END AS fault
  FROM coursework
),
login_checks AS (SELECT *, CASE WHEN length(user_name) > 50 THEN 'TOO_LONG' END AS fault FROM logins),
faults(table_name, fault) AS (
  SELECT 'departments', fault FROM department_rows
  UNION ALL SELECT 'students', fault FROM student_rows
  UNION ALL SELECT 'courses', fault FROM course_rows
  UNION ALL SELECT 'teacher_courses', NULL FROM teacher_courses
  UNION ALL
  SELECT table_name,
         CASE WHEN off_scale THEN 'OUT_OF_RANGE'
              WHEN student_id IS NOT NULL AND student_id NOT IN (FROM loaded_students) THEN 'ORPHAN'
              WHEN course_id IS NOT NULL AND course_id NOT IN (FROM loaded_courses) THEN 'ORPHAN' END
  FROM facts
  UNION ALL
  SELECT 'coursework',
         coalesce(fault, CASE WHEN kind = 'assignment'
                               AND work_id > min(work_id) OVER (PARTITION BY fault, kind, title)
                              THEN 'DUPLICATE' END)
  FROM coursework_checks
  UNION ALL
  SELECT 'logins',
         coalesce(fault, CASE WHEN user_id > min(user_id) OVER (PARTITION BY fault, user_name)
                              THEN 'DUPLICATE' END)
  FROM login_checks
)
SELECT table_name, coalesce(fault, 'LOADED') AS outcome, count(*) AS row_count
FROM faults
GROUP BY ALL
