-- Valid current pairs: latest delivery per pair_row with one of the three labels.
WITH cur AS (
    SELECT * FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
),
valid AS (
    SELECT pair_row AS id, source, sentence1, coalesce(sentence2, '') AS sentence2,
           CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END AS label,
           coalesce(genre, 'base') AS genre
    FROM cur WHERE gold_label IN ('entailment', 'neutral', 'contradiction')
)
SELECT id, source, sentence1, sentence2, label, genre FROM valid
