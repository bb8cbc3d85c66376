-- The tables inside log files, each read by the names in its own header.
WITH lines AS (
    SELECT file_id, line_no, row_number() OVER file - 2 AS row_no, string_split(line_text, ',') AS fields,
           string_split(first(line_text) OVER file, ',') AS header
    FROM raw_lines
    WHERE layout = 'log' AND line_no NOT IN (0, 1, 3, 6) AND line_text <> ''
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
), named AS (
    SELECT *, list_transform(['white', 'red', 'blue', 'green', 'animal'],
                             lambda name: nullif(fields[list_position(header, name)], '')) AS f
    FROM lines WHERE row_no >= 0
), judged AS (
    SELECT *, len(fields) = len(header) AND list_bool_and(list_transform(f[1:4], lambda x:
                  x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)) AS is_valid
    FROM named
)
SELECT file_id, line_no, row_no, v[1]::BIGINT AS white, v[2]::BIGINT AS red, v[3]::BIGINT AS blue,
       v[4]::BIGINT AS green, v[5] AS animal, is_valid
FROM (SELECT *, if(is_valid, f, NULL) AS v FROM judged)
