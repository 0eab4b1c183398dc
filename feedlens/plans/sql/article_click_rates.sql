-- uses: usable_events
WITH counted AS (
    SELECT feed, newsid,
           count(DISTINCT device_id) FILTER (kind = 'inview') AS viewers,
           count(DISTINCT device_id) FILTER (kind = 'click') AS clickers,
           greatest(viewers, clickers) AS n, clickers / n AS p,
           CAST(1.959963984540054 AS DOUBLE) AS z
    FROM usable_events
    GROUP BY feed, newsid
)
SELECT feed, newsid, viewers, clickers,
       if(clickers = 0, 0,
          (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       ) AS click_rate_bound
FROM counted
