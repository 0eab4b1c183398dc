-- uses: located_addresses
SELECT file_id, line_no, ip, ip_number, city, x, y
FROM (SELECT *, string_split(line, '|')[2] AS ip FROM http_log)
LEFT JOIN located_addresses USING (ip)
