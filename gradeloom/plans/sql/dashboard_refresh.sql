WITH scored AS (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades),
names AS (
  SELECT sum(tenths) AS s, count(tenths) AS n
  FROM scored JOIN students USING (student_id)
  GROUP BY first_name, last_name
),
absences AS (
  SELECT 1 - attended::DOUBLE / nullif(total_sessions, 0) AS absence
  FROM attendance JOIN students USING (student_id) JOIN courses USING (course_id)
)
SELECT 'system_average' AS dashboard, 1::BIGINT AS row_count, avg(tenths) / 10 AS headline FROM scored
UNION ALL
SELECT 'leaderboard', least(count(*), 10), max((sign(s) * ((20 * abs(s) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2))
FROM names
UNION ALL SELECT 'absence_report', count(*), max(absence) * 100 FROM absences WHERE absence > 0.3::DOUBLE
UNION ALL SELECT 'course_dashboard', count(*), NULL FROM (SELECT DISTINCT course_name FROM courses)
UNION ALL
SELECT 'course_pass_rate', count(*), NULL
FROM (SELECT DISTINCT course_name FROM courses JOIN grades USING (course_id))
