-- uses: recent_topic_events as usable_events, recent_topic_articles as metadata_lines, news_profile
SELECT * FROM news_profile
