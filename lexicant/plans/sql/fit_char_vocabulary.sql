-- Character 3- to 6-gram vocabulary of the training folder, 20,000 terms, numbered by first appearance.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
norm AS (SELECT id, regexp_replace(lower(text), '\s{2,}', ' ', 'g') AS t FROM corpus WHERE split = 'train'),
ns AS (SELECT unnest([3, 4, 5, 6]) AS n),
starts AS (
    SELECT norm.id, norm.t, ns.n, unnest(range(length(norm.t) - ns.n + 1)) AS pos
    FROM norm, ns WHERE length(norm.t) >= ns.n
),
grams AS (SELECT id, n, pos, substring(t, pos + 1, n) AS term FROM starts),
stats AS (
    SELECT term, count(*) AS tf, count(DISTINCT id) AS df, min(struct_pack(i := id, n := n, p := pos)) AS f
    FROM grams GROUP BY term
),
selected AS (
    SELECT * FROM stats
    WHERE df::DOUBLE <= 0.7::DOUBLE * (SELECT count(*) FROM norm)::DOUBLE
    ORDER BY tf DESC, term LIMIT 20000
)
SELECT term, (row_number() OVER (ORDER BY f.i, f.n, f.p))::INTEGER AS term_id, tf, df FROM selected
