-- uses: user_events as usable_events, news_profile
SELECT device_id AS group_id, entry_key, entry_value FROM news_profile
