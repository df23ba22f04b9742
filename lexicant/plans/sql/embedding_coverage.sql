-- Selected training pair terms and whether each has a pretrained vector.
WITH cur AS (
    SELECT * FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
),
valid AS (
    SELECT pair_row AS id, source, sentence1, coalesce(sentence2, '') AS sentence2,
           CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END AS label,
           coalesce(genre, 'base') AS genre
    FROM cur WHERE gold_label IN ('entailment', 'neutral', 'contradiction')
),
hdr AS (SELECT CAST(string_split(line, ' ')[2] AS INTEGER) AS d FROM vector_lines WHERE line_no = 0),
parsed AS (
    SELECT line_no, f[1] AS term, list_transform(f[2:], lambda v: TRY_CAST(v AS FLOAT)) AS vector
    FROM (SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f
          FROM vector_lines WHERE line_no > 0)
),
vectors AS (
    SELECT term, arg_max(vector, line_no) AS vector FROM parsed
    WHERE len(vector) = (SELECT d FROM hdr) AND len(list_filter(vector, lambda x: x IS NULL)) = 0
    GROUP BY term
),
pterms AS (
    SELECT id, source, genre, label,
           list_filter(regexp_extract_all(lower(sentence1), '[\p{L}\p{N}\x21-\x7E]+'), lambda t: NOT list_contains(['the', 'a', 'an', 'and', 'of', 'to', 'is', 'was', 'not', 'it', 'in', 'this', 'that', 'but', 'for', 'with', 'as', 'on', 'at', 'no', 'so', 'all', 'be', 'his', 'her', 'they', 'very'], t)) AS t1,
           list_filter(regexp_extract_all(lower(sentence2), '[\p{L}\p{N}\x21-\x7E]+'), lambda t: NOT list_contains(['the', 'a', 'an', 'and', 'of', 'to', 'is', 'was', 'not', 'it', 'in', 'this', 'that', 'but', 'for', 'with', 'as', 'on', 'at', 'no', 'so', 'all', 'be', 'his', 'her', 'they', 'very'], t)) AS t2
    FROM valid
),
pdocs AS (SELECT id, list_concat(t1, t2) AS terms FROM pterms WHERE source = 'pairs_train'),
pocc AS (SELECT id, unnest(terms) AS term, unnest(range(len(terms))) AS pos FROM pdocs),
pstats AS (
    SELECT term, count(*) AS tf, count(DISTINCT id) AS df, min(struct_pack(i := id, p := pos)) AS f
    FROM pocc GROUP BY term
),
pselected AS (
    SELECT * FROM pstats
    WHERE df::DOUBLE <= 0.7::DOUBLE * (SELECT count(*) FROM pdocs)::DOUBLE
    ORDER BY tf DESC, term LIMIT 20000
),
pvocab AS (
    SELECT term, (row_number() OVER (ORDER BY f.i, f.p) + 1)::INTEGER AS term_id, tf, df
    FROM pselected WHERE term IN (SELECT term FROM vectors)
)
SELECT term, tf, term IN (SELECT term FROM vectors) AS has_vector FROM pselected
