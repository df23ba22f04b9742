"""lexicant: text-classification data work as Spark DataFrame jobs.

The package turns labelled review files, labelled sentence pairs and
pretrained word-vector files into vocabularies, id sequences, trained
models, predictions and evaluation reports.  Every operator takes and
returns DataFrames; only model-sized data (weights, vocabularies capped by
``max_features``) is ever brought to the Spark driver.

Layout:

- ``functions``  column expressions: tokenizers, n-grams, padding, metrics
- ``sources``    readers and writers: review files, pairs, word vectors,
                 run logs, stored models, encoded datasets
- ``operators``  DataFrame operators: splitting, vocabulary fitting,
                 encoding, scoring, training, evaluation, run analytics
- ``plans``      whole jobs that compose operators over a folder of tables
- ``streaming``  Structured Streaming ingestion and scoring jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
