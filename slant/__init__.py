"""slant: supervised text classification of news articles on Spark.

The library reads labelled article tables, audits and cleans them, makes
reproducible train/test splits, builds hashed TF-IDF features, trains and
tunes Naive Bayes and logistic regression models, scores new and streaming
articles, and reports metrics and error analyses -- all as Spark DataFrame
jobs that scale with the data.

Layout:

* ``sources``   -- reading and writing tables (Parquet, multiline CSV).
* ``functions`` -- column expressions (text cleaning, split hashing).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs of ``(spark, data_dir)`` that read the
  article tables and return a result DataFrame.
* ``streaming`` -- Structured Streaming jobs over incoming deliveries.
"""

__version__ = "0.1.0"
