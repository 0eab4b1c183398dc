-- The number and place of every valid address in the operator's log or the click log.
WITH addresses AS (
    SELECT ip, CAST(string_split(ip, '.') AS BIGINT[]) AS octets,
           ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
    FROM (SELECT string_split(line, '|')[2] AS ip FROM http_log UNION SELECT ip FROM click_log)
    WHERE regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
), ranges AS (
    SELECT line_no, TRY_CAST(fields[3] AS BIGINT) AS low, TRY_CAST(fields[4] AS BIGINT) AS high,
           fields[8] AS city, fields[14] AS x, fields[15] AS y
    FROM (SELECT line_no, string_split(line, '|') AS fields FROM ip_ranges)
    WHERE len(fields) >= 15 AND regexp_full_match(fields[3] || '|' || fields[4], '\d{1,10}\|\d{1,10}')
)
SELECT ip, ip_number, city, x, y
FROM addresses LEFT JOIN ranges ON ip_number BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY low DESC, line_no DESC) = 1
    AND list_max(octets) <= 255
