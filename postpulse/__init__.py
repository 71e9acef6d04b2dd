"""Sentiment analytics over short public posts, built on Spark DataFrames.

The package turns an archive of collected posts and a labelled training corpus
into cleaned text, features, trained classifiers, scored posts and daily or
hourly sentiment series. Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.

Layout:

* ``sources``   readers and writers: archive lines, CSV corpus, word lists,
  ARFF files, day-partitioned prediction tables.
* ``functions`` column expressions: text cleaners, tokenizers, time parsing,
  the Porter stemmer and the term hash.
* ``operators`` table operators: de-duplication, filters, sampling, labelling,
  aggregations and rankings.
* ``models``    MLlib pipelines: hashed TF-IDF, vocabularies, Naive Bayes,
  logistic regression and word-pair embeddings.
* ``plans``     end-to-end jobs, one per report, taking a folder of tables.
* ``streaming`` Structured Streaming jobs over landing folders.
"""

__all__ = ["session"]
