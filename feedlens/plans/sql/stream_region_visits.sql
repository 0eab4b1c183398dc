-- uses: ip_region_lookup
SELECT date_trunc('hour', try_strptime(left(line, 14), '%Y%m%d%H%M%S')) AS hour_start, city, x, y,
       count(*) AS visits
FROM ip_region_lookup JOIN http_log USING (file_id, line_no)
WHERE city IS NOT NULL AND regexp_matches(line, '^\d{17}\|') AND hour_start IS NOT NULL
GROUP BY ALL
