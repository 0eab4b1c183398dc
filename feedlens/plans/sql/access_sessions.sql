-- uses: access_log_parse
WITH paused AS (
    SELECT *, row_number() OVER in_order AS place,
           epoch(requested_at) - lag(epoch(requested_at)) OVER in_order AS pause
    FROM access_log_parse
    WINDOW in_order AS (PARTITION BY ip ORDER BY requested_at, file_id, line_no)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY ip ORDER BY place) AS session_no
    FROM paused
)
SELECT ip, session_no, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS pv, first(path ORDER BY place) AS entry_path,
       last(path ORDER BY place) AS exit_path, first(referrer ORDER BY place) AS entry_referrer
FROM numbered
GROUP BY ip, session_no
