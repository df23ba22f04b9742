"""Training runs from text settings: what is read from them, and whole runs
trained in one task."""

import numpy as np
import pytest
from lexicant.operators.bag_model import MeanEmbeddingClassifier


def test_scoring_parameters_score_like_the_model():
    kernel = MeanEmbeddingClassifier(vocab_size=9, dim=4, doc_len=5)
    p = kernel.init(1)
    ids = np.array([[1, 2, 3, 0, 0], [0, 0, 0, 0, 0], [9, 9, 4, 5, 6]])
    assert np.allclose(kernel._forward(p, ids)[0], kernel._forward(kernel.scoring_params(p), ids)[0])
