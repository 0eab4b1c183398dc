-- uses: cs_scores, content_features, content_typed_load, interaction_weights
WITH offers AS (
    SELECT feed, feature_type, feature, newsid
    FROM content_features JOIN content_typed_load USING (feed, newsid)
    WHERE feed = 'news' AND feature_type IN ('category', 'secondCate', 'tag', 'from')
      AND published_at <= TIMESTAMP '2019-02-01' AND TIMESTAMP '2019-02-01' < expires_at
    QUALIFY row_number() OVER (PARTITION BY feature_type, feature
                               ORDER BY published_at DESC, newsid) <= 20
), unseen AS (
    SELECT device_id, newsid, sum(cs) AS score
    FROM cs_scores JOIN offers USING (feed, feature_type, feature)
    ANTI JOIN interaction_weights USING (feed, device_id, newsid)
    GROUP BY ALL
)
SELECT device_id,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY round(score, 9) DESC, newsid)
            AS INTEGER) AS item_rank,
       newsid, score
FROM unseen
QUALIFY item_rank <= 10
