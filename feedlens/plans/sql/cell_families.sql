SELECT col_family, count(DISTINCT row_key) AS row_count,
       count(DISTINCT (row_key, qualifier)) AS cell_count, count(*) AS write_count
FROM cell_puts
GROUP BY col_family
