-- One student's recorded grades under their full name.
CREATE OR REPLACE TEMPORARY FUNCTION graded_transcript(wanted_student BIGINT)
RETURNS TABLE (
  grade_id BIGINT, student_id BIGINT, student STRING, course_name STRING,
  midterm INT, final_exam INT, average DOUBLE, status STRING
)
RETURN
  SELECT grade_id, student_id, first_name || ' ' || last_name, course_name,
         midterm, final_exam, average, status
  FROM scored_grades
  JOIN students USING (student_id)
  JOIN courses USING (course_id)
  WHERE student_id = wanted_student
