SELECT *, year(graded_on) || CASE WHEN month(graded_on) <= 6 THEN '-1' ELSE '-2' END AS term
FROM grades
WHERE student_id IS NOT NULL AND graded_on IS NOT NULL
QUALIFY rank() OVER (PARTITION BY student_id ORDER BY year(graded_on) DESC, month(graded_on) > 6 DESC) = 1
