-- uses: stream_word_count
SELECT * FROM stream_word_count WHERE second(window_start) % 10 = 5
