WITH lines AS (
    SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
    FROM documents
    WHERE text <> ''
)
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
      FROM lines
      WHERE NOT regexp_full_match(line, ' +'))
GROUP BY word
