"""From folders of review files to a tested model."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicant.functions.text import english_stop_words
from lexicant.operators import evaluation
from lexicant.operators.trainer import TrainConfig
from lexicant.plans.documents import DOC_LEN, Analyzer, encoded_dataset, with_validation
from lexicant.plans.models import score_with_stored_models
from lexicant.plans.training import DOC_CONFIG, best_epoch, fit_bag_model
from lexicant.session import log, new_workdir, save
from lexicant.sources.models import write_models
from lexicant.sources.reviews import read_review_folder, review_corpus

LEARNING_RATES = (0.1, 0.01, 0.001)


def select_and_test(spark: SparkSession, folder: str, lrs=LEARNING_RATES, cfg: TrainConfig = DOC_CONFIG) -> DataFrame:
    """Train on the reviews in ``folder`` once per learning rate, select on validation
    reviews, and score the test reviews once: ``id, probability, prediction, label``.

    The selected state is the best over all rates and epochs; ties go to the rate
    listed first, then to the earliest epoch.  Test reviews influence neither the vocabulary,
    nor the weights, nor the selection.  Each rate's settings and history, the selected model with its vocabulary,
    the predictions and their metrics are stored.
    """
    work = new_workdir(spark, "model_selection")
    docs = save(review_corpus(read_review_folder(spark, folder)), f"{work}/reviews")
    analyzer = Analyzer(stop_words=english_stop_words())
    learn_from = with_validation(docs.filter(F.col("split") == "train"), work)
    data, vocab = encoded_dataset(learn_from, analyzer, f"{work}/data")
    size = vocab.count()

    def fit(lr: float) -> tuple[float, int | None, str]:
        run, settings = f"{work}/runs/lr={lr}", replace(cfg, lr=lr)
        spark.createDataFrame([(json.dumps(asdict(settings)),)], "value string").write.text(f"{run}/params")
        history = fit_bag_model(spark, data, size, run, settings).collect()
        return *best_epoch(history), run

    with ThreadPoolExecutor(max_workers=len(lrs)) as pool:
        accuracy, epoch, run = max(pool.map(fit, lrs), key=lambda r: r[0])
    if epoch is None:
        raise ValueError("no state was right on any validation review")
    log.info("selected epoch %d of %s: validation accuracy %.4f", epoch, run, accuracy)
    name = F.lit("selected").alias("run_id")
    params = F.create_map(F.lit("docLen"), F.lit(str(DOC_LEN)), F.lit("selectedFrom"), F.lit(run))
    write_models(vocab.select(name, "term_id", "term"),
                 spark.read.parquet(f"{run}/checkpoints/epoch={epoch}").select(name, "tensor", "row", "values"),
                 spark.range(1).select(name, params.alias("params")), f"{work}/model")

    test = docs.filter(F.col("split") == "test").select("id", "text", "label")
    scored = save(score_with_stored_models(spark, test, f"{work}/model"), f"{work}/predictions")
    for row in save(evaluation.binary_metrics(scored), f"{work}/metrics").collect():
        log.info("%s model: %d test reviews, accuracy %.4f, loss %.4f", *row)
    return scored.select("id", "probability", "prediction", "label")
