WITH scored AS (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades)
SELECT first_name, last_name, sum(tenths)::DOUBLE / (10 * count(tenths)) AS average
FROM scored JOIN students USING (student_id)
GROUP BY first_name, last_name
ORDER BY average DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 1
