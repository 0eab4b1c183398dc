-- uses: stream_payload_word_count
SELECT window_start, word,
       CAST(sum(occurrences) OVER (PARTITION BY word ORDER BY window_start) AS BIGINT) AS running_total
FROM stream_payload_word_count
