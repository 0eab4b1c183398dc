-- uses: live_words
SELECT window_start, word, count(*) AS occurrences
FROM live_words
WHERE source = 'broker'
GROUP BY ALL
