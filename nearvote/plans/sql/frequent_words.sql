-- The 100 most frequent words of the text lines with their share of all pieces.
WITH c AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
    GROUP BY word
)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count,
       count / sum(count) OVER () AS share
FROM c
QUALIFY rank <= 100
