-- Grades with their exam score, in exact tenths and in points, and their status under the entry rule.
CREATE OR REPLACE TEMPORARY VIEW scored_grades AS
SELECT *,
       tenths / 10 AS average,
       CASE WHEN final_exam < {final_floor} OR tenths < 10 * {pass_mark} THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT *, {midterm_weight}L * midterm + {final_weight}L * final_exam AS tenths FROM grades)
