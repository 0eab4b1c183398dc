SELECT row_key, col_family, qualifier, cell_value, version_ms
FROM cell_puts
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier
                           ORDER BY version_ms DESC, put_seq DESC) = 1
