-- The grades of the student whose login name is the session's user.
CREATE OR REPLACE TEMPORARY VIEW own_grades AS
SELECT user_id, grade_id, user_name, student_id, course_name, midterm, final_exam, average, status
FROM logins
JOIN scored_grades USING (student_id)
JOIN courses USING (course_id)
JOIN students USING (student_id)
WHERE user_name = current_user()
