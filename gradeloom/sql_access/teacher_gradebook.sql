-- The grades in each teacher's courses. Filter on teacher_id for one teacher's book.
CREATE OR REPLACE TEMPORARY VIEW teacher_gradebook AS
SELECT teacher_id, grade_id, student_id, first_name, last_name, course_name,
       midterm, final_exam, average, status
FROM teacher_courses
JOIN scored_grades USING (course_id)
JOIN students USING (student_id)
JOIN courses USING (course_id)
