"""The mean-of-embeddings binary document classifier.

``p = sigmoid(w . mean(E[ids]) + b)`` over the first ``doc_len`` ids,
``E[0]`` fixed at zero (padding), binary cross-entropy averaged over the
batch.  ``E`` starts as N(0, 1) and the linear layer as U(+-1/sqrt(dim)).
"""

from __future__ import annotations

import numpy as np
import pandas as pd


# Reviews scored at once: each is expanded to ``doc_len`` ids and as many embedding rows.
REVIEWS_AT_ONCE = 256


class MeanEmbeddingClassifier:
    frozen: tuple = ()

    def __init__(self, vocab_size: int, dim: int = 100, doc_len: int = 300):
        self.vocab_size, self.dim, self.doc_len = vocab_size, dim, doc_len

    def init(self, seed: int) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        emb = rng.standard_normal((self.vocab_size + 1, self.dim))
        emb[0] = 0.0
        bound = 1.0 / np.sqrt(self.dim)
        return {"embedding": emb,
                "linear.weight": rng.uniform(-bound, bound, (1, self.dim)),
                "linear.bias": rng.uniform(-bound, bound, (1, 1))}

    def batch(self, pdf: pd.DataFrame) -> dict:
        ids = np.zeros((len(pdf), self.doc_len), dtype=np.int64)
        for i, seq in enumerate(pdf["ids"]):
            s = np.asarray(seq, dtype=np.int64)[: self.doc_len]
            ids[i, : len(s)] = s
        y = pdf["label"].to_numpy(dtype=np.float64) if "label" in pdf else None
        return {"ids": ids, "y": y}

    def _forward(self, p, ids):
        lengths = np.maximum((ids > 0).sum(axis=1), 1).astype(np.float64)
        mean = p["embedding"][ids].sum(axis=1) / lengths[:, None]
        z = mean @ p["linear.weight"][0] + p["linear.bias"][0, 0]
        return 1.0 / (1.0 + np.exp(-z)), mean, lengths

    def gradients(self, p, batch, rng):
        ids, y = batch["ids"], batch["y"]
        prob, mean, lengths = self._forward(p, ids)
        hits = int(((prob > 0.5).astype(np.float64) == y).sum())
        dz = (prob - y) / len(y)
        w = p["linear.weight"][0]
        # Each occurrence of id u in document b adds dz_b / length_b * w to
        # row u: sum the scalar weights per id, then one outer product.
        weights = np.bincount(ids.ravel(), weights=np.repeat(dz / lengths, ids.shape[1]),
                              minlength=p["embedding"].shape[0])
        weights[0] = 0.0
        d_emb = weights[:, None] * w[None, :]
        return {"embedding": d_emb,
                "linear.weight": (dz @ mean)[None, :],
                "linear.bias": np.array([[dz.sum()]])}, hits

    def scoring_params(self, p) -> dict[str, np.ndarray]:
        """A model of dimension 1 that scores as ``p`` does: only the product of
        each embedding row with the linear weights matters."""
        return {"embedding": p["embedding"] @ p["linear.weight"].T, "linear.weight": np.ones((1, 1)),
                "linear.bias": p["linear.bias"]}

    def prepared(self, p) -> dict[str, np.ndarray]:
        """``p`` for scoring many batches: nothing is left to prepare."""
        return p

    def predict_frame(self, p, pdf: pd.DataFrame) -> pd.DataFrame:
        prob = np.concatenate([self._forward(p, self.batch(pdf.iloc[start:start + REVIEWS_AT_ONCE])["ids"])[0]
                               for start in range(0, max(1, len(pdf)), REVIEWS_AT_ONCE)])
        return pd.DataFrame({"id": pdf["id"], "probability": prob,
                             "prediction": (prob > 0.5).astype(np.int32),
                             "label": pdf["label"].astype(np.int32)})


PREDICTION_SCHEMA = "id string, probability double, prediction int, label int"
