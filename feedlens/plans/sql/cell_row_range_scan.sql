-- uses: cell_upsert
SELECT 'range' AS scan_name, row_key, col_family, qualifier, cell_value
FROM cell_upsert
WHERE 'rowkey_1' <= row_key AND row_key < 'rowkey_2'
UNION ALL
SELECT 'up_to', row_key, col_family, qualifier, cell_value FROM cell_upsert WHERE row_key <= 'rk002'
