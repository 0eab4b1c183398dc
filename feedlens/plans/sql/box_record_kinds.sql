-- uses: box_records
SELECT file_id, kind, count(*) AS records FROM box_records GROUP BY ALL
