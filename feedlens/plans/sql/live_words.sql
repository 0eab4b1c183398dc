-- Every word of the three live text sources with its 5-second window. In payloads, the byte FF
-- becomes U+FFFD; DuckDB refuses any other damage.
WITH lines AS (
    SELECT channel AS source, sent_at, line FROM text_stream WHERE channel = 'socket'
    UNION ALL
    SELECT channel, sent_at,
           decode(CAST(replace(CAST(payload AS VARCHAR), '\xFF', '\xEF\xBF\xBD') AS BLOB))
    FROM text_stream
    WHERE channel = 'agent'
    UNION ALL
    SELECT 'broker', msg_time, msg_value FROM broker_records WHERE topic = 'text'
)
SELECT source, epoch_ms(epoch_ms(sent_at) // 5000 * 5000) AS window_start,
       unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM lines
WHERE NOT regexp_full_match(line, ' +')
