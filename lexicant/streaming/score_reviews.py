"""Continuous scoring of arriving review files with every stored model.

Review files arrive as Parquet rows (``file_path, content, size_bytes,
modified_at``) in a landing folder.  Each micro-batch keeps the test-folder
review files, scores them with every stored document model (static
tables), and writes its predictions to ``batch=<id>`` of the output table.
A replayed batch overwrites its own folder, so predictions are appended
exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexicant.operators import scoring
from lexicant.sources.reviews import review_corpus

REVIEW_FILE_SCHEMA = "file_path string, content string, size_bytes bigint, modified_at timestamp"
PREDICTION_SCHEMA = "run_id string, id string, probability double, prediction int, label int"


def start_review_scoring(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         vocab: DataFrame, tensors: DataFrame, params: DataFrame,
                         max_files_per_trigger: int = 4,
                         available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; ``vocab``, ``tensors`` and ``params`` are the
    stored models (``model_vocab``, ``model_weights``, ``run_params``)."""
    settings = scoring.model_settings(vocab, tensors, params)
    stream = (spark.readStream.schema(REVIEW_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        docs = review_corpus(batch).filter(F.col("split") == "test").select("id", "text", "label")
        scored = scoring.score_documents(docs, vocab, tensors, settings)
        scored.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def whole_batches(spark: SparkSession, output: str) -> list[str]:
    """Folders of the batches that Spark has marked as written whole."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """All predictions of the batches that the stream has written whole."""
    batches = whole_batches(spark, output)
    if not batches:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(*batches)
