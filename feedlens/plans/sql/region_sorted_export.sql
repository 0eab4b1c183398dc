-- uses: ip_region_lookup
SELECT row_number() OVER (ORDER BY city, file_id, line_no) AS place, file_id, line_no, city, x, y
FROM ip_region_lookup
WHERE city IS NOT NULL
