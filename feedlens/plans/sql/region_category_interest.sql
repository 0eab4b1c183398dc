-- uses: usable_events, located_addresses, content_features
WITH reads AS (
    SELECT city, feature AS category, count(DISTINCT (device_id, newsid)) AS read_count
    FROM usable_events JOIN located_addresses USING (ip) JOIN content_features USING (feed, newsid)
    WHERE kind = 'click' AND feed = 'news' AND city <> '' AND feature_type = 'category'
    GROUP BY ALL
)
SELECT *, read_count / sum(read_count) OVER (PARTITION BY city) AS read_share,
       read_share / (sum(read_count) OVER (PARTITION BY category) / sum(read_count) OVER ()) AS lift
FROM reads
