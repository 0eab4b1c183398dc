-- uses: cell_upsert
SELECT row_key, col_family, qualifier, cell_value,
       row_key || '==> ' || col_family || '{' || qualifier || ':' || cell_value || '}' AS cell_text
FROM cell_upsert
WHERE row_key = 'rk0001'
