-- Class ids of the current pair labels, null when the label is unknown.
WITH cur AS (
    SELECT * FROM sentence_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_row ORDER BY ingested_at DESC) = 1
)
SELECT pair_row AS id, gold_label,
       (CASE gold_label WHEN 'entailment' THEN 0 WHEN 'neutral' THEN 1 WHEN 'contradiction' THEN 2 END)::INTEGER AS label_id
FROM cur
