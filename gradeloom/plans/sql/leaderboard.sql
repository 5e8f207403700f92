WITH scored AS (SELECT *, (10 * (0.4 * midterm + 0.6 * final_exam))::BIGINT AS tenths FROM grades),
totals AS (
  SELECT first_name, last_name, sum(tenths) AS s, count(tenths) AS n
  FROM scored JOIN students USING (student_id)
  GROUP BY first_name, last_name
),
means AS (SELECT *, (sign(s) * ((20 * abs(s) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS average FROM totals)
SELECT row_number() OVER (
         ORDER BY average DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST
       )::INT AS place,
       first_name, last_name, average
FROM means
QUALIFY place <= 10
