-- uses: access_log_parse
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS pv, count(DISTINCT ip) AS uv
FROM access_log_parse
GROUP BY ALL
