"""tessera: classification analytics on Spark DataFrames.

Reads raw tables and uploaded text files, cleans and encodes features, makes
reproducible key-hashed splits, trains linear SVMs, decision trees and small
neural networks, evaluates and tunes them, and scores new rows, all as Spark
jobs that partition and shuffle the work across a cluster.

Layout:
    sources    readers for parquet tables, delimited files and uploaded lines
    functions  Column expressions (encodings, splits, arrays, hosts)
    operators  fitted state, metrics, ordered prefix sums and the three learners
    plans      whole queries and jobs over the passenger, digit and page tables
    streaming  restartable Structured Streaming versions of ingestion and scoring
"""

__version__ = "0.1.0"
