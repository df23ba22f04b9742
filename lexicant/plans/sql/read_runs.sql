-- Resolved per-epoch history of every run, accuracies as fractions.
WITH latest AS (
    SELECT * FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
hist AS (
    SELECT l.run_id, p.task, p.encoder, TRY_CAST(p.params['lr'] AS DOUBLE) AS lr, l.epoch,
           l.train_acc / 100.0 AS train_acc, l.val_acc / 100.0 AS val_acc, l.train_loss, l.val_loss
    FROM latest l JOIN run_params p ON p.run_id = l.run_id
)
SELECT run_id, task, encoder, lr, epoch, train_acc, val_acc, train_loss, val_loss FROM hist
