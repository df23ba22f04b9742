-- Character 3- to 6-grams after lower-casing and folding white-space runs.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
norm AS (SELECT id, regexp_replace(lower(text), '\s{2,}', ' ', 'g') AS t FROM corpus),
ns AS (SELECT unnest([3, 4, 5, 6]) AS n),
starts AS (
    SELECT norm.id, norm.t, ns.n, unnest(range(length(norm.t) - ns.n + 1)) AS pos
    FROM norm, ns WHERE length(norm.t) >= ns.n
)
SELECT id, n::INTEGER AS n, pos::INTEGER AS pos, substring(t, pos + 1, n) AS gram FROM starts
