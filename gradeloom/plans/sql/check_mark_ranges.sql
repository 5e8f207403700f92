WITH marks(table_name, column_name, row_id, work_id, mark) AS (
  SELECT 'coursework_scores', 'score', student_id, work_id, score FROM coursework_scores
  UNION ALL SELECT 'grades', 'midterm', grade_id, NULL, midterm FROM grades
  UNION ALL SELECT 'grades', 'final_exam', grade_id, NULL, final_exam FROM grades
  UNION ALL SELECT 'grade_submissions', 'midterm', submission_id, NULL, midterm FROM grade_submissions
  UNION ALL SELECT 'grade_submissions', 'final_exam', submission_id, NULL, final_exam FROM grade_submissions
  UNION ALL SELECT 'grade_updates', 'midterm', update_id, NULL, midterm FROM grade_updates
  UNION ALL SELECT 'grade_updates', 'final_exam', update_id, NULL, final_exam FROM grade_updates
)
SELECT DISTINCT * FROM marks WHERE mark NOT BETWEEN 0 AND 100
