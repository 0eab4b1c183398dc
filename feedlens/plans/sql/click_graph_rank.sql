-- uses: interaction_weights
WITH RECURSIVE arcs AS (
    SELECT feed, unnest(['d' || device_id, 'i' || newsid]) AS node,
           unnest(['i' || newsid, 'd' || device_id]) AS neighbour, weight
    FROM interaction_weights
    WHERE kind = 'click'
), nodes AS (
    SELECT feed, node, count(*) AS degree, sum(weight) AS total_weight,
           count(*) OVER (PARTITION BY feed) AS node_count
    FROM arcs
    GROUP BY feed, node
), walk AS (
    SELECT 0 AS step, feed, node, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT step + 1, feed, neighbour, 0.15 / node_count + 0.85 * sum(score * weight / total_weight)
    FROM walk JOIN nodes USING (feed, node) JOIN arcs USING (feed, node)
    WHERE step < 10
    GROUP BY step, feed, neighbour, node_count
)
SELECT feed, substr(node, 2) AS newsid, degree AS clickers, score AS walk_score
FROM walk JOIN nodes USING (feed, node)
WHERE step = 10 AND starts_with(node, 'i')
