-- uses: accepted_metadata
SELECT feed, newsid,
       json_extract_string(item, '$.title') AS title,
       json_extract_string(item, '$.from') AS publisher,
       CASE WHEN json_type(item, '$.category') = 'ARRAY'
            THEN json_extract_string(item, '$.category[*]') END AS category,
       CASE WHEN json_type(item, '$.tag') = 'ARRAY'
            THEN json_extract_string(item, '$.tag[*]') END AS tag,
       epoch_ms(TRY_CAST(json_extract_string(item, '$.publishTime') AS BIGINT)) AS published_at,
       epoch_ms(TRY_CAST(json_extract_string(item, '$.expire') AS BIGINT)) AS expires_at,
       count(DISTINCT line) OVER (PARTITION BY feed, newsid) AS edit_count
FROM accepted_metadata
QUALIFY row_number() OVER (
    PARTITION BY feed, newsid
    ORDER BY TRY_CAST(json_extract_string(item, '$.timestamp') AS BIGINT) DESC NULLS LAST, line DESC
) = 1
