-- uses: stream_word_count
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word)
            AS INTEGER) AS word_rank,
       word, occurrences
FROM stream_word_count
QUALIFY word_rank <= 3
