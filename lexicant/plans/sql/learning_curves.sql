-- Train and validation accuracy series of the document runs, named by lr.
WITH latest AS (
    SELECT * FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
hist AS (
    SELECT l.run_id, p.task, p.encoder, TRY_CAST(p.params['lr'] AS DOUBLE) AS lr, l.epoch,
           l.train_acc / 100.0 AS train_acc, l.val_acc / 100.0 AS val_acc, l.train_loss, l.val_loss
    FROM latest l JOIN run_params p ON p.run_id = l.run_id
),
docs AS (
    SELECT h.*, 'lr=' || coalesce(p.params['lr'], '') AS series
    FROM hist h JOIN run_params p ON p.run_id = h.run_id WHERE h.task = 'documents'
),
long AS (
    SELECT run_id, series, epoch, 'train' AS kind, train_acc AS acc FROM docs
    UNION ALL
    SELECT run_id, series, epoch, 'val' AS kind, val_acc AS acc FROM docs
)
SELECT run_id, series, epoch, kind, acc, (SELECT max(epoch) FROM docs)::INTEGER AS last_epoch
FROM long WHERE acc IS NOT NULL
