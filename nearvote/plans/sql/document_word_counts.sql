-- Words of the document corpus, cut into lines at CRLF, CR or LF, split on single spaces.
WITH docs AS (
    SELECT regexp_split_to_array(text, '\r\n|\r|\n') AS parts,
           regexp_matches(text, '(\r\n|\r|\n)$') AS ends_with_break
    FROM documents
    WHERE text IS NOT NULL AND text <> ''
),
lines AS (
    SELECT unnest(CASE WHEN ends_with_break THEN parts[1:len(parts) - 1] ELSE parts END) AS line FROM docs
)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
GROUP BY word
