"""Training jobs for the document classifiers.

``train_document_classifier`` learns the mean-of-embeddings model from drawn
batches; ``train_ngram_logistic`` fits Spark MLlib's
logistic regression on length-normalised id counts.  Both read the stored
document dataset (train and val splits of the training folder).
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.operators import trainer
from lexicant.operators.bag_model import PREDICTION_SCHEMA, MeanEmbeddingClassifier
from lexicant.plans.documents import DOC_LEN, build_document_dataset
from lexicant.session import log, new_workdir, save

HISTORY_SCHEMA = "epoch int, train_acc double, val_acc double"
DOC_CONFIG = trainer.TrainConfig(epochs=10, batch_size=32, lr=0.001, optimizer="adam", seed=42, shards=2)
EMB_DIM = 100


def _accuracy(preds: DataFrame) -> float:
    return preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def best_epoch(history: list) -> tuple[float, int | None]:
    """The best validation accuracy of ``history`` and the earliest epoch that reached it,
    which is the last one stored as a checkpoint; ``(0, None)`` if there is none."""
    kept = [(row["val_acc"], -row["epoch"]) for row in history if (row["val_acc"] or 0) > 0]
    return (max(kept)[0], -max(kept)[1]) if kept else (0.0, None)


def _write_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def fit_bag_model(spark: SparkSession, data: DataFrame, vocab_size: int, work: str,
                  cfg: trainer.TrainConfig = DOC_CONFIG, dim: int = EMB_DIM,
                  doc_len: int = DOC_LEN, stop_after: int | None = None,
                  resume: bool = False) -> DataFrame:
    """Train the mean-of-embeddings classifier; returns its history.

    Every epoch stores the full training state (weights, optimizer moments,
    history) under ``work/state``, so a run that stops (or is stopped after
    ``stop_after`` epochs) resumes from its last stored epoch with
    ``resume=True``.  A model is stored under ``work/checkpoints/epoch=N``
    whenever validation accuracy beats every earlier epoch, and the final
    model's validation predictions under ``work/val_predictions``.
    """
    kernel = MeanEmbeddingClassifier(vocab_size, dim, doc_len)
    if resume:
        meta = _read_json(spark, f"{work}/state/latest")
        start, history, best = meta["epoch"] + 1, meta["history"], meta["best"]
        rows = trainer.read_tensors(spark, f"{work}/state/epoch={meta['epoch']}")
        shapes = {k: v.shape for k, v in kernel.init(cfg.seed).items()}
        params = trainer.from_rows(rows, shapes)
        state = {"t": meta["t"]}
        state.update(trainer.moments_from_rows(rows, shapes))
        batches = spark.read.parquet(f"{work}/batches")
        val = spark.read.parquet(f"{work}/val")
    else:
        start, history, best = 0, [], 0.0
        params, state = kernel.init(cfg.seed), {}
        # Terms beyond the model's length do not count, so no worker receives them.
        seen = data.select("id", F.slice("ids", 1, doc_len).alias("ids"), "label", "split")
        train = seen.filter(F.col("split") == "train").drop("split")
        batches = save(trainer.draw_batches(train, cfg), f"{work}/batches", partition_by=["epoch"])
        val = save(seen.filter(F.col("split") == "val").drop("split"), f"{work}/val")
    last = cfg.epochs - 1 if stop_after is None else min(cfg.epochs - 1, stop_after)
    for epoch in range(start, last + 1):
        state_path = f"{work}/state/epoch={epoch}"
        params, state, train_acc = trainer.run_epoch(spark, batches, kernel, params, state, cfg,
                                                     epoch, state_path)
        preds = trainer.predict_rows(spark, val, kernel, params, PREDICTION_SCHEMA)
        val_acc = _accuracy(preds)
        history.append([epoch, train_acc, val_acc])
        log.info("epoch %d: train %.4f val %.4f", epoch, train_acc or 0.0, val_acc or 0.0)
        if val_acc is not None and val_acc > best:
            best = val_acc
            spark.read.parquet(state_path).filter(~F.col("tensor").rlike("^(m:|v:|@)")) \
                .select("tensor", "row", "values").write.mode("overwrite") \
                .parquet(f"{work}/checkpoints/epoch={epoch}")
        _write_json(spark, {"epoch": epoch, "history": history, "best": best,
                            "t": int(state.get("t", 0))}, f"{work}/state/latest")
    if history and history[-1][0] == cfg.epochs - 1:
        trainer.predict_rows(spark, val, kernel, params, PREDICTION_SCHEMA) \
            .write.mode("overwrite").parquet(f"{work}/val_predictions")
    out = spark.createDataFrame([tuple(h) for h in history], HISTORY_SCHEMA)
    out.write.mode("overwrite").parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def train_document_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the mean-of-embeddings review classifier (dimension 100, 10
    epochs, batch 32, Adam at 0.001, seed 42) on the train split and log
    train and validation accuracy per epoch, keeping the best model."""
    work = new_workdir(spark, "document_classifier")
    data, vocab = build_document_dataset(spark, root, f"{work}/data")
    return fit_bag_model(spark, data, vocab.count(), work)


def resume_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the document classifier, stop it after epoch 4, then resume it
    from its stored state and continue to the planned last epoch.  Rows
    carry ``resumed`` = true for epochs run after the restart."""
    work = new_workdir(spark, "resumed_classifier")
    data, vocab = build_document_dataset(spark, root, f"{work}/data")
    size = vocab.count()
    fit_bag_model(spark, data, size, work, stop_after=4)
    full = fit_bag_model(spark, data, size, work, resume=True)
    return full.withColumn("resumed", F.col("epoch") > 4)


def sweep_document_models(spark: SparkSession, root: str, lrs=(0.1, 0.01, 0.001), dims=(50, 100),
                          base: trainer.TrainConfig = DOC_CONFIG) -> DataFrame:
    """Train the document classifier once per learning rate and embedding
    dimension, sharing one stored dataset, and return comparable per-epoch
    histories."""
    work = new_workdir(spark, "document_sweep")
    data, vocab = build_document_dataset(spark, root, f"{work}/data")
    size = vocab.count()
    grid = [(lr, dim) for lr in lrs for dim in dims]

    def fit(setting):
        lr, dim = setting
        run = f"{work}/lr={lr}/emb_dim={dim}"
        cfg = replace(base, lr=lr)
        _write_json(spark, {"lr": lr, "embDim": dim, "n_iter": cfg.epochs,
                            "batchSize": cfg.batch_size, "optimizer": cfg.optimizer,
                            "seed": cfg.seed, "docLen": DOC_LEN}, f"{run}/params")
        hist = fit_bag_model(spark, data, size, run, cfg, dim=dim)
        return hist.select(F.lit(lr).alias("lr"), F.lit(dim).alias("emb_dim"), "epoch",
                           "train_acc", "val_acc")

    # Runs are independent: their Spark jobs are submitted concurrently.
    with ThreadPoolExecutor(max_workers=len(grid)) as pool:
        histories = list(pool.map(fit, grid))
    out = histories[0]
    for h in histories[1:]:
        out = out.unionByName(h)
    return out


def train_ngram_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit logistic regression on length-normalised counts of each
    document's first 300 ids (train split) and score the val split; the
    fitted pipeline is stored."""
    work = new_workdir(spark, "ngram_logistic")
    data, vocab = build_document_dataset(spark, root, f"{work}/data")
    size = vocab.count()
    docs = data.select("id", "split", F.col("label").cast("double").alias("label"),
                       F.transform(F.slice("ids", 1, DOC_LEN), lambda i: i.cast("string"))
                       .alias("tokens"))
    counts = CountVectorizerModel.from_vocabulary([str(i) for i in range(1, size + 1)],
                                                  inputCol="tokens", outputCol="counts")
    pipeline = Pipeline(stages=[
        counts,
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=1e-4, standardization=False),
    ])
    model = pipeline.fit(docs.filter(F.col("split") == "train"))
    model.write().overwrite().save(f"{work}/model")
    scored = model.transform(docs.filter(F.col("split") == "val"))
    prob = vector_to_array("probability")[1]
    return scored.select("id", prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("prediction"),
                         F.col("label").cast("int").alias("label"))
