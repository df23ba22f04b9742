-- Share of each label among training pairs whose second sentence has a word, and its standard score.
WITH cur AS (
    SELECT * FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
),
valid AS (
    SELECT pair_row AS id, coalesce(sentence2, '') AS sentence2,
           CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END AS label
    FROM cur WHERE gold_label IN ('entailment', 'neutral', 'contradiction') AND source = 'pairs_train'
),
labels AS (
    SELECT l.label, (SELECT count(*) FROM valid v WHERE v.label = l.label) / (SELECT count(*) FROM valid)::DOUBLE AS p
    FROM (SELECT unnest([0, 1, 2]) AS label) l
),
terms AS (
    SELECT DISTINCT id, label, unnest(regexp_extract_all(lower(sentence2), '[\p{L}\p{N}\x21-\x7E]+')) AS term FROM valid
),
counts AS (
    SELECT t.term, l.label::INTEGER AS label, count(*) AS n, count(*) FILTER (t.label = l.label) AS n_label, any_value(l.p) AS p
    FROM terms t CROSS JOIN labels l GROUP BY t.term, l.label
)
SELECT term, label, n, n_label, n_label / n::DOUBLE AS share,
       CASE WHEN p > 0 AND p < 1 THEN (n_label / n::DOUBLE - p) / sqrt(p * (1 - p) / n) END AS z
FROM counts
