"""topiclens: topic analysis of large annotated news corpora on Spark.

The package turns annotated word tokens, article metadata lines and raw
article text into lemma bags, TF-IDF features and LDA topic models, then
compares topic mixtures across countries, websites and months.  Every
step is a function from DataFrames to DataFrames; the fitted parts are
Spark ML models.

Layout
------
``functions``  column expressions (parsing, shard names, formatting, statistics)
``sources``    readers for the corpus inputs, stage tables and quarantine
``operators``  cleaning, features, topic models, profiles, trends, clusters
``plans``      named queries over a folder of corpus tables and the batch jobs
``streaming``  Structured Streaming versions of the cleaning and metadata jobs
"""

__version__ = "0.1.0"
