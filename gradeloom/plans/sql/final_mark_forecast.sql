WITH inputs AS (
  SELECT grade_id, midterm, final_exam,
         CASE WHEN total_sessions > 0 AND attended IS NOT NULL
              THEN least(1, greatest(0, 1 - attended::DOUBLE / total_sessions)) ELSE 0 END AS absence
  FROM grades LEFT JOIN attendance USING (student_id, course_id)
  WHERE midterm BETWEEN 0 AND 100
),
-- The slope of absence comes from the part of it that the midterm does not explain.
training AS (
  SELECT *, absence - midterm * regr_slope(absence, midterm) OVER () AS unexplained
  FROM inputs
  WHERE final_exam BETWEEN 0 AND 100
  QUALIFY min(midterm) OVER () < max(midterm) OVER ()
),
sloped AS (SELECT *, regr_slope(final_exam, unexplained) OVER () AS per_absence FROM training),
fit AS (
  SELECT per_absence, regr_slope(final_exam - per_absence * absence, midterm) AS per_midterm,
         regr_intercept(final_exam - per_absence * absence, midterm) AS intercept
  FROM sloped
  GROUP BY per_absence
  HAVING max(unexplained) - min(unexplained) > 1e-9
)
SELECT grade_id, midterm, absence,
       (SELECT intercept + per_midterm * midterm + per_absence * absence FROM fit) AS predicted_final
FROM inputs
WHERE final_exam IS NULL
