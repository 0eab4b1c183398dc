-- uses: usable_events
WITH active AS (
    SELECT DISTINCT feed, device_id, CAST(epoch_ms(ts) AS DATE) AS active_on FROM usable_events
), starts AS (
    SELECT feed, device_id, min(active_on) AS started_on FROM active GROUP BY feed, device_id
), cohorts AS (
    SELECT feed, started_on, count(*) AS size FROM starts GROUP BY feed, started_on
)
SELECT feed, CAST(started_on AS VARCHAR) AS first_day,
       CAST(active_on - started_on AS INTEGER) AS days_later,
       count(*) AS devices, count(*) / size AS retained_share
FROM active JOIN starts USING (feed, device_id) JOIN cohorts USING (feed, started_on)
GROUP BY feed, started_on, active_on, size
