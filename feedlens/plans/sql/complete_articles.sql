-- uses: accepted_metadata
SELECT newsid,
       count(*) FILTER (list_min([
           coalesce(json_array_length(item, list_key), 0)
           FOR list_key IN ['category', 'secondCate', 'tag', 't64', 't128', 't256', 't512', 't1000']
       ]) > 0) AS full_lines,
       count(*) AS all_lines
FROM accepted_metadata
WHERE feed = 'news'
GROUP BY newsid
HAVING full_lines > 0
