SELECT grade_id, student_id, course_id, graded_on
FROM grades ANTI JOIN enrollments USING (student_id, course_id)
WHERE student_id IS NOT NULL AND course_id IS NOT NULL
