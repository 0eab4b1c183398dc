-- uses: cell_upsert
SELECT row_key, col_family, qualifier, cell_value FROM cell_upsert WHERE col_family < '2'
