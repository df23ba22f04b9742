-- Punctuation-keeping tokens of both sentences of every valid pair.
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
toks AS (
    SELECT id, regexp_extract_all(lower(sentence1), '[\p{L}\p{N}\x21-\x7E]+') AS t1,
               regexp_extract_all(lower(sentence2), '[\p{L}\p{N}\x21-\x7E]+') AS t2
    FROM valid
)
SELECT id, 1 AS side, unnest(range(len(t1)))::INTEGER AS pos, unnest(t1) AS token FROM toks
UNION ALL
SELECT id, 2 AS side, unnest(range(len(t2)))::INTEGER AS pos, unnest(t2) AS token FROM toks
