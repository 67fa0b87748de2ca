-- Lines, usable lines, repeats and longest line per training bitmap file.
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{400}')) AS usable,
       count(*) - count(DISTINCT (line_no, value)) AS repeated,
       max(length(value))::INTEGER AS max_length,
       left(url_decode(replace(file_name, '+', '%2B')), 1) AS label
FROM train_bitmaps GROUP BY file_name
