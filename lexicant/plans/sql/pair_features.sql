-- Mean-embedding sentence vectors combined by concatenation and by product.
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
),
side_occ AS (
    SELECT id, 1 AS side, unnest(t1) AS term, unnest(range(len(t1))) AS pos FROM pterms
    UNION ALL
    SELECT id, 2 AS side, unnest(t2) AS term, unnest(range(len(t2))) AS pos FROM pterms
),
side_ids AS (
    SELECT o.id, o.side, list(coalesce(v.term_id, 1) ORDER BY o.pos) AS ids
    FROM side_occ o LEFT JOIN pvocab v ON v.term = o.term GROUP BY o.id, o.side
),
enc AS (
    SELECT p.id, p.source, p.genre, p.label,
           coalesce(s1.ids, []::INTEGER[])::INTEGER[] AS ids1, coalesce(s2.ids, []::INTEGER[])::INTEGER[] AS ids2
    FROM pterms p
    LEFT JOIN side_ids s1 ON s1.id = p.id AND s1.side = 1
    LEFT JOIN side_ids s2 ON s2.id = p.id AND s2.side = 2
),
emb AS (
    SELECT v.term_id, w.vector FROM pvocab v JOIN vectors w ON w.term = v.term
    UNION ALL
    SELECT unnest([0, 1])::INTEGER, list_transform(range((SELECT d FROM hdr)), lambda i: 0.0::FLOAT)
),
ids AS (
    SELECT id, 1 AS side, unnest(ids1) AS tid FROM enc
    UNION ALL
    SELECT id, 2 AS side, unnest(ids2) AS tid FROM enc
),
dims AS (
    SELECT ids.id, ids.side, unnest(range(len(emb.vector))) AS k, unnest(emb.vector)::DOUBLE AS x
    FROM ids JOIN emb ON emb.term_id = ids.tid
),
means AS (
    SELECT id, side, list(m ORDER BY k) AS m FROM (
        SELECT id, side, k, avg(x) AS m FROM dims GROUP BY id, side, k) GROUP BY id, side
),
zero AS (SELECT list_transform(range((SELECT d FROM hdr)), lambda i: 0.0::DOUBLE) AS z),
uv AS (
    SELECT e.id, coalesce(a.m, (SELECT z FROM zero)) AS u, coalesce(b.m, (SELECT z FROM zero)) AS v
    FROM enc e LEFT JOIN means a ON a.id = e.id AND a.side = 1 LEFT JOIN means b ON b.id = e.id AND b.side = 2
)
SELECT id, 'concat' AS mode, list_concat(u, v) AS features FROM uv
UNION ALL
SELECT id, 'product' AS mode, list_transform(range(len(u)), lambda i: u[i + 1] * v[i + 1]) AS features FROM uv
