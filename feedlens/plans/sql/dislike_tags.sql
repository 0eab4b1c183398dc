-- uses: ranked_scores
SELECT device_id, 'dislikeTag_' || feature || '_' || metric AS entry_key, score AS entry_value,
       place AS tag_rank
FROM ranked_scores
WHERE feed = 'news' AND feature_type = 'tag' AND metric IN ('cs', 'ck') AND place > 500
