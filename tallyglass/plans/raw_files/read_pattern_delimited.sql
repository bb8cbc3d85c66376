-- The first three numbers between runs of non-digits.
SELECT file_id, line_no, len(fields)::INT AS field_count,
       try_cast(fields[1] AS BIGINT) AS c0, try_cast(fields[2] AS BIGINT) AS c1, try_cast(fields[3] AS BIGINT) AS c2
FROM (SELECT *, string_split(regexp_replace(line_text, '[^0-9]+', ',', 'g'), ',') AS fields FROM raw_lines)
WHERE layout = 'coded' AND line_text <> ''
