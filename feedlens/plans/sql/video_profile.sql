-- uses: ranked_scores, count_entries
SELECT device_id, entry_key, score AS entry_value
FROM ranked_scores
WHERE feed = 'video' AND metric IN ('cs', 'ck') AND place <= CASE feature_type
    WHEN 'tag' THEN 300 WHEN 'outertag' THEN 300 WHEN 'outercate' THEN 30 WHEN 'from' THEN 100 END
UNION ALL
SELECT device_id, entry_key, entry_value FROM count_entries WHERE feed = 'video'
