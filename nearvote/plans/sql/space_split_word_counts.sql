-- Words of the text lines split on single spaces, with their counts.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
