-- The five terms that pushed each wrong prediction most towards the wrong class.
WITH corpus AS (
    SELECT file_path AS id,
           CASE WHEN strpos(content, chr(10)) > 0
                THEN substr(content, 1, strpos(content, chr(10))) ELSE content END AS text,
           CASE string_split(file_path, '/')[-2] WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label,
           string_split(file_path, '/')[-3] AS split
    FROM review_files
    WHERE ends_with(string_split(file_path, '/')[-1], 'txt')
),
tests AS (SELECT id, text, label FROM corpus WHERE split = 'test'),
toks AS (
    SELECT id, label, unnest(t) AS term, unnest(range(len(t))) AS pos
    FROM (SELECT id, label, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM tests)
),
runs AS (SELECT DISTINCT run_id FROM model_vocab),
settings AS (
    SELECT r.run_id, TRY_CAST(p.params['docLen'] AS INTEGER) AS doc_len,
           (SELECT max(len(values)) FROM model_weights w WHERE w.run_id = r.run_id AND tensor = 'embedding') AS dim,
           (SELECT max(values) FROM model_weights w WHERE w.run_id = r.run_id AND tensor = 'linear.weight' AND row = 0) AS w,
           (SELECT max(values[1]) FROM model_weights w WHERE w.run_id = r.run_id AND tensor = 'linear.bias') AS b
    FROM runs r LEFT JOIN run_params p ON p.run_id = r.run_id
),
known AS (
    SELECT v.run_id, t.id, t.label, t.pos, v.term_id, v.term,
           row_number() OVER (PARTITION BY v.run_id, t.id ORDER BY t.pos) AS k
    FROM toks t JOIN model_vocab v ON v.term = t.term
),
weights AS (
    SELECT e.run_id, e.row AS term_id,
           list_sum(list_transform(range(len(s.w)), lambda i: s.w[i + 1] * e.values[i + 1])) AS x
    FROM model_weights e JOIN settings s ON s.run_id = e.run_id WHERE e.tensor = 'embedding'
),
terms AS (
    SELECT k.run_id, k.id, k.label, k.term, count(*)::INTEGER AS occurrences, sum(w.x) AS pushed, any_value(s.b) AS b
    FROM known k JOIN settings s ON s.run_id = k.run_id
    JOIN weights w ON w.run_id = k.run_id AND w.term_id = k.term_id
    WHERE k.k <= s.doc_len GROUP BY k.run_id, k.id, k.label, k.term
),
scored AS (
    SELECT *, pushed / sum(occurrences) OVER doc AS contribution,
           1.0 / (1.0 + exp(-(sum(pushed) OVER doc / sum(occurrences) OVER doc + b))) AS probability
    FROM terms WINDOW doc AS (PARTITION BY run_id, id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY round(abs(contribution), 12) DESC, term)::INTEGER AS rank
    FROM scored
    WHERE (probability > 0.5 AND label = 0 AND contribution > 0)
       OR (probability <= 0.5 AND label = 1 AND contribution < 0)
)
SELECT run_id, id, rank, term, occurrences, contribution, probability, label FROM ranked WHERE rank <= 5
