-- uses: placed_events
SELECT feed, last_page, count(*) AS visits, count(*) FILTER (clicked) AS visits_with_click,
       avg(seconds) AS mean_seconds
FROM (
    SELECT feed, max(page_no) AS last_page, bool_or(kind = 'click') AS clicked,
           (max(ts) - min(ts)) / 1000 AS seconds
    FROM placed_events WHERE visit_token <> '' GROUP BY feed, device_id, visit_token
)
GROUP BY feed, last_page
