-- uses: box_log_parse
SELECT program_name, count(*) AS plays, count(DISTINCT mac_line) AS boxes,
       CAST(sum(CAST(duration AS BIGINT)) AS BIGINT) AS watched_seconds,
       avg(least(CAST(duration AS BIGINT) / CAST(total_duration AS BIGINT), 1)) AS completion
FROM box_log_parse
WHERE program_name <> '' AND regexp_full_match(duration, '\d{1,9}')
  AND regexp_full_match(total_duration, '\d{1,9}') AND TRY_CAST(total_duration AS BIGINT) > 0
GROUP BY program_name
