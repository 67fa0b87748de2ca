-- Word counts per text file, split on single spaces.
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY file_name, word
