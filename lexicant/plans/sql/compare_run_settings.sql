-- Best validation accuracy by task, setting and value, over the runs that had the value.
WITH latest AS (
    SELECT * FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
best AS (SELECT run_id, max(val_acc / 100.0) AS best_val FROM latest GROUP BY run_id HAVING max(val_acc) IS NOT NULL),
entries AS (
    SELECT run_id, task, unnest(map_entries(params)) AS e FROM run_params
),
settings AS (
    SELECT run_id, task, e.key AS setting, e.value AS value FROM entries WHERE e.key <> 'encoder'
    UNION ALL SELECT run_id, task, 'encoder', encoder FROM run_params
)
SELECT task, setting, value, count(*) AS n_runs, avg(best_val) AS mean_best, max(best_val) AS top_best,
       first(run_id ORDER BY best_val DESC, run_id) AS top_run
FROM settings JOIN best USING (run_id)
WHERE value IS NOT NULL
GROUP BY task, setting, value
