-- Accuracy and mean binary cross-entropy (ln floored at -100) per document run.
SELECT run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(CASE WHEN q <= 0 THEN -100.0 ELSE greatest(ln(q), -100.0) END)) AS loss
FROM (SELECT *, CASE WHEN label = 1 THEN probability ELSE 1.0 - probability END AS q FROM doc_predictions)
GROUP BY run_id
