"""Text retrieval, link analysis, regression and Naive Bayes as Spark jobs.

The package is layered, and each layer imports only from those listed above it:

``runtime``    session settings, size limits and the shared scratch directory
``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations and model fitting
``sources``    readers, writers and persisted tables
``jobs``       batch jobs that read from input paths and write to output paths
``streaming``  Structured Streaming jobs that incrementally update persisted tables
``plans``      named queries over a directory of Parquet tables
``llm``        optional operators that prepare a corpus for training language models
"""

__version__ = "0.1.0"
