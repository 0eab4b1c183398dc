-- uses: cs_scores
SELECT feed, feature_type, feature,
       CAST(row_number() OVER (PARTITION BY feed, feature_type, feature
                               ORDER BY round(cs, 9) DESC, device_id) AS INTEGER) AS audience_rank,
       device_id, cs
FROM cs_scores
QUALIFY audience_rank <= 100
