-- uses: news_profile
SELECT entry_key, '20190201' AS pday, count(*) AS devices, avg(entry_value) AS mean_value,
       min(entry_value) AS min_value, max(entry_value) AS max_value
FROM news_profile
GROUP BY entry_key
