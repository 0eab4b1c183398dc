-- uses: placed_events
WITH counted AS (
    SELECT feed, page_no, pos,
           count(DISTINCT (device_id, newsid, ts)) FILTER (kind = 'inview') AS inview_count,
           count(DISTINCT (device_id, newsid, ts)) FILTER (kind = 'click') AS click_count,
           greatest(inview_count, click_count) AS n, click_count / n AS p,
           CAST(1.959963984540054 AS DOUBLE) AS z
    FROM placed_events
    GROUP BY feed, page_no, pos
)
SELECT feed, page_no, pos, inview_count, click_count,
       if(click_count = 0, 0,
          (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       ) AS click_rate_bound
FROM counted
