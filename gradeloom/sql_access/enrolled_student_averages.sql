-- Each student's mean over enrolled courses; a grade weighs once per enrollment in its course.
-- One aggregate counts both sides per pair, so repeated pairs do not multiply rows and a task holds a pair once.
-- The students are never broadcast: their ids compress so well that Spark would take millions for a small table.
CREATE OR REPLACE TEMPORARY VIEW enrolled_student_averages AS
WITH pair_rows AS (
  SELECT student_id, course_id, true AS is_enrollment, NULL AS tenths FROM enrollments
  UNION ALL
  SELECT student_id, course_id, false AS is_enrollment, tenths FROM scored_grades
),
pairs AS (
  SELECT student_id, double(count_if(is_enrollment)) AS times, count_if(NOT is_enrollment) AS grade_count,
         sum(tenths) AS tenths_sum, count(tenths) AS scored_count
  FROM pair_rows
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL
  GROUP BY student_id, course_id
),
means AS (
  SELECT student_id, try_divide(sum(times * tenths_sum), 10 * sum(times * scored_count)) AS average
  FROM pairs
  WHERE times > 0 AND grade_count > 0
  GROUP BY student_id
)
SELECT /*+ MERGE(students) */ student_id, first_name, last_name, average
FROM means JOIN students USING (student_id)
