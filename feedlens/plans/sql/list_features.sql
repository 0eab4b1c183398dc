-- Every list-valued key of every accepted line, without its null entries.
-- uses: accepted_metadata
SELECT feed, newsid, line, list_key,
       list_filter(json_extract_string(json_extract(item, list_key), '$[*]'),
                   lambda entry: entry IS NOT NULL) AS entries
FROM (SELECT *, unnest(json_keys(item)) AS list_key FROM (SELECT DISTINCT * FROM accepted_metadata))
WHERE json_type(json_extract(item, list_key)) = 'ARRAY'
