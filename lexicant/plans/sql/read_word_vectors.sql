-- One vector per word over lines with exactly D values; the highest line wins.
WITH hdr AS (SELECT CAST(string_split(line, ' ')[2] AS INTEGER) AS d FROM vector_lines WHERE line_no = 0),
parsed AS (
    SELECT line_no, f[1] AS term, list_transform(f[2:], lambda v: TRY_CAST(v AS FLOAT)) AS vector
    FROM (SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f
          FROM vector_lines WHERE line_no > 0)
),
vectors AS (
    SELECT term, arg_max(vector, line_no) AS vector FROM parsed
    WHERE len(vector) = (SELECT d FROM hdr) AND len(list_filter(vector, lambda x: x IS NULL)) = 0
    GROUP BY term
)
SELECT term, vector FROM vectors
