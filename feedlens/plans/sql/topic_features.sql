-- uses: list_features
WITH distinct_lists AS (
    SELECT DISTINCT feed, newsid, list_key AS feature_type, entries
    FROM list_features
    WHERE feed = 'news' AND list_key IN ('t64', 't128', 't256', 't512', 't1000')
)
SELECT feed, newsid, feature_type, feature, count(*) AS occurrences
FROM (SELECT feed, newsid, feature_type, unnest(entries) AS feature FROM distinct_lists)
GROUP BY ALL
