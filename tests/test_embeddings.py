"""Embeddings of word pairs on made-up rows, and how well they tell the corpus's classes apart."""

from __future__ import annotations

import numpy as np
from postpulse.plans import model_jobs


def test_embeddings_tell_classes_apart(spark, sf001):
    assert model_jobs.nb_word2vec(spark, sf001).first()["accuracy"] > 0.65
