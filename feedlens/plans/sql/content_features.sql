-- uses: accepted_metadata, list_features
WITH publishers AS (
    SELECT feed, newsid, line, trim(json_extract_string(item, '$.from'), ' ') AS publisher
    FROM accepted_metadata
), distinct_lists AS (
    SELECT feed, newsid, list_key AS feature_type, entries
    FROM list_features
    WHERE (feed = 'news' AND list_key IN ('category', 'secondCate', 'tag'))
       OR (feed = 'video' AND list_key IN ('tag', 'outertag', 'outercate'))
    UNION
    SELECT feed, newsid, 'from', [publisher]
    FROM publishers
    WHERE feed IN ('news', 'video') AND publisher IS NOT NULL
    UNION
    SELECT feed, newsid, 'categoryDfrom', [category || '-' || publisher FOR category IN entries]
    FROM list_features JOIN publishers USING (feed, newsid, line)
    WHERE feed = 'news' AND list_key = 'category' AND publisher <> 'null'
    UNION
    SELECT feed, newsid, 'categoryTag',
           flatten([[category || '-' || tag FOR tag IN t.entries] FOR category IN c.entries])
    FROM list_features c JOIN list_features t USING (feed, newsid, line)
    WHERE feed = 'news' AND c.list_key = 'category' AND t.list_key = 'tag'
)
SELECT feed, newsid, feature_type, feature, count(*) AS occurrences
FROM (SELECT feed, newsid, feature_type, unnest(entries) AS feature FROM distinct_lists)
GROUP BY ALL
