"""quarry: table analysis and modelling on Spark.

Every operator takes and returns Spark DataFrames. Statistics are learned with
aggregates that combine map-side, rows are ordered and split with seeded key
hashes instead of a global random stream, and only model-sized state (a few
coefficients, a vocabulary of bounded size, a tree) ever reaches the driver.

Packages:
    sources    declared-schema readers for the tables the jobs consume
    functions  Column-level helpers (key hashing, text, dates, distributions)
    operators  DataFrame-to-DataFrame building blocks (profiling, sampling,
               features, text, baskets, neighbours, metrics)
    models     estimators that learn from DataFrames
    plans      the analysis jobs, one function of (spark, data_dir) each
    streaming  incremental versions of jobs over arriving rows
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
