-- Every review's terms mapped to vocabulary ids in order, unknown terms dropped.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
docs AS (
    SELECT id, label, split,
           list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'),
                       lambda t: NOT list_contains(['the', 'a', 'an', 'and', 'of', 'to', 'is', 'was', 'not', 'it', 'in', 'this', 'that', 'but', 'for', 'with', 'as', 'on', 'at', 'no', 'so', 'all', 'be', 'his', 'her', 'they', 'very'], t)) AS terms
    FROM corpus
),
occ AS (
    SELECT id, split, unnest(terms) AS term, unnest(range(len(terms))) AS pos FROM docs
),
stats AS (
    SELECT term, count(*) AS tf, count(DISTINCT id) AS df, min(struct_pack(i := id, p := pos)) AS f
    FROM occ WHERE split = 'train' GROUP BY term
),
selected AS (
    SELECT * FROM stats
    WHERE df::DOUBLE <= 0.7::DOUBLE * (SELECT count(*) FROM docs WHERE split = 'train')::DOUBLE
    ORDER BY tf DESC, term LIMIT 20000
),
vocab AS (
    SELECT term, (row_number() OVER (ORDER BY f.i, f.p))::INTEGER AS term_id, tf, df FROM selected
),
enc AS (
    SELECT d.id, list(v.term_id ORDER BY o.pos) FILTER (WHERE v.term_id IS NOT NULL) AS ids
    FROM docs d LEFT JOIN occ o ON o.id = d.id LEFT JOIN vocab v ON v.term = o.term
    GROUP BY d.id
)
SELECT id, coalesce(ids, []::INTEGER[]) AS ids, len(coalesce(ids, []::INTEGER[]))::INTEGER AS length FROM enc
