-- Word tokens of every review with their positions.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
toks AS (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM corpus)
SELECT id, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS token FROM toks
