-- Every stored pair prediction with the current sentences and label of its pair.
WITH cur AS (
    SELECT pair_row, sentence1, coalesce(sentence2, '') AS sentence2,
           CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END AS label
    FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
)
SELECT p.run_id, p.pair_row AS id, p.genre, c.sentence1, c.sentence2, p.prediction,
       1.0 / list_sum(list_transform(p.logits, lambda x: exp(x - p.logits[p.prediction + 1]))) AS confidence,
       c.label,
       CASE WHEN c.label IS NULL THEN 'unlabelled' WHEN c.label = p.prediction THEN 'right' ELSE 'wrong' END AS outcome
FROM pair_predictions p LEFT JOIN cur c ON c.pair_row = p.pair_row
