-- uses: watch_time_weights as interaction_weights, video_profile
SELECT * FROM video_profile
