"""Training and scoring jobs of the classifiers: learning, stored models and
plain-loop versions of both sentence encoders."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from lexicant.plans import training
from lexicant.plans.documents import build_document_dataset
from lexicant.session import new_workdir


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def times(rows, x, bias):
    return [sum(a * b for a, b in zip(row, x)) + c for row, c in zip(rows, bias)]


def cnn_vector(t, x):
    for b in "12":
        weight, out = t[f"conv{b}.weight"], []
        k = len(weight[0]) // len(x[0])
        for start in range(len(x) - k + 1):
            flat = [v for position in x[start:start + k] for v in position]
            h = times(weight, flat, t[f"conv{b}.bias"][0])
            out.append([max(0.0, (v - m) / math.sqrt(var + 1e-5) * g + c) for v, m, var, g, c in zip(
                h, *(t[f"norm{b}.{n}"][0] for n in ("mean", "var", "weight", "bias")))])
        x = out
    return [max(column) for column in zip(*x)]


def gru_vector(t, x, length):
    out = []
    for side, steps in (("forward", x[:length]), ("backward", x[:length][::-1])):
        size = len(t[f"gru.{side}.state"][0])
        h = [0.0] * size
        for v in steps:
            a = times(t[f"gru.{side}.input"], v, t[f"gru.{side}.input_bias"][0])
            s = times(t[f"gru.{side}.state"], h, t[f"gru.{side}.state_bias"][0])
            r = [sigmoid(a[i] + s[i]) for i in range(size)]
            z = [sigmoid(a[size + i] + s[size + i]) for i in range(size)]
            n = [math.tanh(a[2 * size + i] + r[i] * s[2 * size + i]) for i in range(size)]
            h = [(1 - z[i]) * n[i] + z[i] * h[i] for i in range(size)]
        out += h
    return out


def plain_logits(t, model, sentences, terms):
    vectors = []
    for words in sentences:
        ids = [terms.get(w, 1) for w in words][:model["doc_len"]]
        length = max(1, len(ids))
        x = [t["embedding"][i] for i in ids + [0] * (model["doc_len"] - len(ids))]
        vectors.append(cnn_vector(t, x) if model["encoder"] == "cnn" else gru_vector(t, x, length))
    u, v = vectors
    features = [a * b for a, b in zip(u, v)] if model["product"] else u + v
    hidden = [max(0.0, x) for x in times(t["linear1.weight"], features, t["linear1.bias"][0])]
    return times(t["linear2.weight"], hidden, t["linear2.bias"][0])


def test_document_classifier_beats_the_majority_class(spark, mid):
    history = {r["epoch"]: r["val_acc"] for r in
               training.train_document_classifier(spark, mid).collect()}
    data, _ = build_document_dataset(spark, mid, new_workdir(spark, "majority"))
    majority = data.filter("split = 'val'").groupBy("label").count() \
        .agg(F.max("count") / F.sum("count")).first()[0]
    assert sorted(history) == list(range(10)) and history[9] >= majority + 0.1
