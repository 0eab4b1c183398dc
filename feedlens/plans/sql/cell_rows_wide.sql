-- uses: cell_upsert
SELECT row_key,
       max(cell_value) FILTER (col_family = 'info' AND qualifier = 'name') AS name,
       CAST(max(cell_value) FILTER (col_family = 'info' AND qualifier = 'age'
                                    AND regexp_full_match(cell_value, '\d{1,9}')) AS INTEGER) AS age,
       max(cell_value) FILTER (col_family = 'base_info' AND qualifier = 'city') AS city,
       count(*) AS cell_count
FROM cell_upsert
GROUP BY row_key
