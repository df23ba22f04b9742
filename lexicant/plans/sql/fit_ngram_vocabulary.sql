-- Word 1- to 3-gram vocabulary of the training folder, 50,000 terms, numbered by first appearance.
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
ns AS (SELECT unnest([1, 2, 3]) AS n),
starts AS (
    SELECT d.id, d.split, d.terms, ns.n, unnest(range(len(d.terms) - ns.n + 1)) AS pos
    FROM docs d, ns WHERE len(d.terms) >= ns.n
),
grams AS (SELECT id, split, n, pos, array_to_string(terms[pos + 1 : pos + n], ' ') AS term FROM starts),
stats AS (
    SELECT term, count(*) AS tf, count(DISTINCT id) AS df, min(struct_pack(i := id, n := n, p := pos)) AS f
    FROM grams WHERE split = 'train' GROUP BY term
),
selected AS (
    SELECT * FROM stats
    WHERE df::DOUBLE <= 0.7::DOUBLE * (SELECT count(*) FROM docs WHERE split = 'train')::DOUBLE
    ORDER BY tf DESC, term LIMIT 50000
)
SELECT term, (row_number() OVER (ORDER BY f.i, f.n, f.p))::INTEGER AS term_id, tf, df FROM selected
