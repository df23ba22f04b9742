-- Best validation accuracy, its earliest epoch, and the final epoch's accuracy per run.
WITH latest AS (
    SELECT * FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
hist AS (
    SELECT l.run_id, p.task, p.encoder, TRY_CAST(p.params['lr'] AS DOUBLE) AS lr, l.epoch,
           l.train_acc / 100.0 AS train_acc, l.val_acc / 100.0 AS val_acc, l.train_loss, l.val_loss
    FROM latest l JOIN run_params p ON p.run_id = l.run_id
),
best AS (SELECT run_id, max(val_acc) AS best_val FROM hist GROUP BY run_id)
SELECT b.run_id, b.best_val,
       (SELECT min(epoch) FROM hist h WHERE h.run_id = b.run_id AND h.val_acc = b.best_val)::INTEGER AS best_epoch,
       (SELECT max(epoch) FROM hist h WHERE h.run_id = b.run_id)::INTEGER AS final_epoch,
       (SELECT arg_max(val_acc, epoch) FROM hist h WHERE h.run_id = b.run_id) AS final_val
FROM best b
