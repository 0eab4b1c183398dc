-- uses: word_count
SELECT *, row_number() OVER (ORDER BY occurrences DESC, word) AS word_rank FROM word_count
