-- uses: ranked_scores, count_entries
SELECT device_id, entry_key, score AS entry_value
FROM ranked_scores
WHERE feed = 'news' AND metric IN ('cs', 'ck') AND place <= CASE feature_type
    WHEN 'tag' THEN 500 WHEN 'from' THEN 100 WHEN 'categoryDfrom' THEN 200 ELSE place END
UNION ALL
SELECT device_id, entry_key, entry_value FROM count_entries WHERE feed = 'news'
