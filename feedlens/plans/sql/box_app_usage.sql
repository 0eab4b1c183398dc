-- uses: box_log_parse
WITH timed AS (
    SELECT package_name, coalesce(client_type, 'unknown') AS client_type, mac_line,
           date_diff('second', try_strptime(start_time, '%Y%m%d%H%M%S'),
                     try_strptime(end_time, '%Y%m%d%H%M%S')) AS seconds
    FROM box_log_parse
    WHERE regexp_full_match(start_time, '\d{14}') AND regexp_full_match(end_time, '\d{14}')
)
SELECT package_name, client_type, count(*) AS uses, count(DISTINCT mac_line) AS boxes,
       CAST(sum(seconds) AS BIGINT) AS total_seconds, max(seconds) AS longest_seconds
FROM timed
WHERE seconds >= 0
GROUP BY ALL
