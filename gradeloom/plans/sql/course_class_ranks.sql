SELECT grade_id, student_id, course_id, w::DOUBLE AS average,
       rank() OVER (PARTITION BY course_id ORDER BY w DESC) AS class_rank,
       count(*) OVER (PARTITION BY course_id) AS class_size
FROM (SELECT *, 0.4 * midterm + 0.6 * final_exam AS w FROM grades)
WHERE course_id IS NOT NULL AND w IS NOT NULL
