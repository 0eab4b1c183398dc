-- uses: list_features
SELECT unnest(['previous', 'current']) AS feed, newsid, 'category' AS feature_type, feature,
       1 AS occurrences
FROM (SELECT newsid, unnest(entries) AS feature
      FROM (SELECT DISTINCT newsid, entries FROM list_features
            WHERE feed = 'news' AND list_key = 'category'))
