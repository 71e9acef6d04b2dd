"""MLlib pipelines for sentiment classification.

A pipeline runs from raw text to prediction: optional cleaning, tokenizing,
stop-word removal, optional n-grams, then hashed counts (``HashingTF``) or a
vocabulary (``CountVectorizer``), optional IDF weights, and a classifier. The fitted ``PipelineModel`` holds every
stage, so scoring loads one folder and refits nothing.

Driver memory: the fitted parameters (3,000-wide hashing, a vocabulary) are
what reach the driver; rows stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, NGram, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.models.stages import AsciiTokenizer, PorterStemmer, SubstringRewriter, TrainingCleaner

NUM_FEATURES = 3000
# A vocabulary limit above any number of terms.
EVERY_TERM = (1 << 31) - 1


def text_stages(
    stopwords: Sequence[str],
    text_col: str = "text",
    clean: bool = False,
    n: int = 1,
    stem: bool = False,
    rules: Sequence[tuple[str, str]] = (),
) -> tuple[list, str]:
    """Stages from a text column to a term-array column; returns (stages, terms column)."""
    stages: list = []
    col = text_col
    if rules:
        stages.append(SubstringRewriter(inputCol=col, outputCol="rewritten_text", finds=[f for f, _ in rules], replacements=[r for _, r in rules]))
        col = "rewritten_text"
    if clean:
        stages.append(TrainingCleaner(inputCol=col, outputCol="clean_text"))
        col = "clean_text"
    stages.append(AsciiTokenizer(inputCol=col, outputCol="tokens"))
    stages.append(StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=list(stopwords), caseSensitive=False))
    terms = "terms"
    if stem:
        stages.append(PorterStemmer(inputCol=terms, outputCol="stems"))
        terms = "stems"
    if n > 1:
        stages.append(NGram(n=n, inputCol=terms, outputCol="grams"))
        terms = "grams"
    return stages, terms


def hashed_tfidf_nb(
    stopwords: Sequence[str], clean: bool = False, n: int = 1, num_features: int = NUM_FEATURES, idf: bool = True
) -> Pipeline:
    """Tokens → hashed counts → IDF → multinomial Naive Bayes (smoothing 1)."""
    stages, terms = text_stages(stopwords, clean=clean, n=n)
    stages.append(HashingTF(inputCol=terms, outputCol="tf", numFeatures=num_features))
    features = "tf"
    if idf:
        stages.append(IDF(inputCol="tf", outputCol="features"))
        features = "features"
    stages.append(NaiveBayes(featuresCol=features, labelCol="label", smoothing=1.0, modelType="multinomial"))
    return Pipeline(stages=stages)


def vocabulary_counts_nb(stopwords: Sequence[str], vocab_size: int = NUM_FEATURES) -> Pipeline:
    """Tokens → counts over the most frequent terms → multinomial Naive Bayes (smoothing 1)."""
    stages, terms = text_stages(stopwords)
    stages.append(CountVectorizer(inputCol=terms, outputCol="features", vocabSize=vocab_size))
    stages.append(NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"))
    return Pipeline(stages=stages)


def stemmed_logistic(
    stopwords: Sequence[str], rules: Sequence[tuple[str, str]] = (), reg_param: float = 0.01, max_iter: int = 10_000
) -> Pipeline:
    """Tokens → Porter stems → counts → L2-regularised logistic regression.

    The vocabulary holds every stem, and the fit runs until it converges.
    """
    stages, terms = text_stages(stopwords, stem=True, rules=rules)
    stages.append(CountVectorizer(inputCol=terms, outputCol="features", vocabSize=EVERY_TERM))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter))
    return Pipeline(stages=stages)


def class_probability(probability: Column, index: int) -> Column:
    """One class's probability from an MLlib probability vector."""
    return vector_to_array(probability)[index]


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline; the training rows are cached for the multi-pass fits."""
    cached = train.persist()
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline with every stage into a new folder ``path``."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a fitted pipeline saved with :func:`save_model`."""
    return PipelineModel.load(path)


def naive_bayes_log_probabilities(model: PipelineModel) -> tuple[list[float], list[list[float]]]:
    """``(log prior per class, log likelihood per class and feature)`` of the pipeline's Naive Bayes."""
    nb = model.stages[-1]
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    return pi, theta
