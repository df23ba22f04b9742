-- Pairs that both, one or none of two runs get right, by the pair's current label and genre.
WITH cur AS (
    SELECT pair_row, coalesce(genre, 'base') AS genre,
           CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END AS label
    FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
),
scored AS (
    SELECT DISTINCT p.run_id, pair_row, c.genre, p.prediction = c.label AS ok
    FROM pair_predictions p JOIN cur c USING (pair_row) WHERE c.label IS NOT NULL
),
counts AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.genre, count(*) AS n,
           count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a,
           count(*) FILTER (b.ok AND NOT a.ok) AS only_b, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
    FROM scored a JOIN scored b ON a.pair_row = b.pair_row AND a.run_id < b.run_id
    GROUP BY ALL
)
SELECT *, (only_a - only_b) / n::DOUBLE AS diff,
       CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) ^ 2 / (only_a + only_b)::DOUBLE END AS chi2
FROM counts
