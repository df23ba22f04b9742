-- Accuracy of each pair run per genre.
SELECT run_id, genre, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pair_predictions GROUP BY run_id, genre
