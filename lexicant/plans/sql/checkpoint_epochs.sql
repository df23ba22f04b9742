-- Epochs whose validation accuracy strictly beats every earlier epoch of the run.
WITH latest AS (
    SELECT * FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
hist AS (
    SELECT l.run_id, p.task, p.encoder, TRY_CAST(p.params['lr'] AS DOUBLE) AS lr, l.epoch,
           l.train_acc / 100.0 AS train_acc, l.val_acc / 100.0 AS val_acc, l.train_loss, l.val_loss
    FROM latest l JOIN run_params p ON p.run_id = l.run_id
),
marked AS (
    SELECT run_id, epoch, val_acc,
           coalesce(max(val_acc) OVER (PARTITION BY run_id ORDER BY epoch
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
    FROM hist
)
SELECT run_id, epoch, val_acc FROM marked WHERE val_acc IS NOT NULL AND val_acc > best_before
