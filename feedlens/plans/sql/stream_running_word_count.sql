-- uses: live_words
SELECT word, count(*) AS occurrences FROM live_words WHERE source = 'socket' GROUP BY word
