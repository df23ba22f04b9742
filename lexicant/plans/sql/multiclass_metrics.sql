-- First-arg-max accuracy and mean softmax cross-entropy per pair run.
SELECT run_id, count(*) AS n,
       avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[label + 1]) AS loss
FROM pair_predictions GROUP BY run_id
