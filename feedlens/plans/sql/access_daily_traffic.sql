-- uses: access_log_parse
SELECT coalesce(day, 'all') AS log_day, count(*) AS pv, count(DISTINCT ip) AS uv,
       CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_sent
FROM (SELECT strftime(requested_at, '%Y-%m-%d') AS day, * FROM access_log_parse)
GROUP BY ROLLUP (day)
