-- Vocabulary size and occurrence coverage per n-gram range and term cap.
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
    SELECT term, min(n) AS n, count(*) AS tf, count(DISTINCT id) AS df FROM grams WHERE split = 'train' GROUP BY term
),
ranges AS (SELECT unnest([1, 2, 3]) AS hi),
caps AS (SELECT unnest([20000, 50000, 100000]) AS cap),
ranked AS (
    SELECT r.hi, s.term, s.tf, row_number() OVER (PARTITION BY r.hi ORDER BY s.tf DESC, s.term) AS rk
    FROM stats s JOIN ranges r ON s.n <= r.hi
    WHERE s.df::DOUBLE <= 0.7::DOUBLE * (SELECT count(*) FROM docs WHERE split = 'train')::DOUBLE
),
totals AS (SELECT r.hi, sum(s.tf) AS total FROM stats s JOIN ranges r ON s.n <= r.hi GROUP BY r.hi)
SELECT '1-' || r.hi AS ngram_range, c.cap::INTEGER AS cap,
       (SELECT count(*) FROM ranked k WHERE k.hi = r.hi AND k.rk <= c.cap) AS n_terms,
       coalesce((SELECT sum(tf) FROM ranked k WHERE k.hi = r.hi AND k.rk <= c.cap), 0) / t.total AS coverage
FROM ranges r, caps c, totals t WHERE t.hi = r.hi
