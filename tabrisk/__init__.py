"""tabrisk: fraud scoring and tabular binary classification on Spark DataFrames.

The package joins transaction and identity tables, profiles them, prepares
model inputs (sparse-column removal, imputation, one-hot encoding, a time
ordered split), fits and tunes logistic regression, random forest and boosted
tree models with pyspark.ml, and evaluates scores with exact metrics.

Layout:
    sources    reading the four input tables, CSV input, submission sinks
    functions  column expressions (hour of day, log amount, stand-in score)
    operators  joins, ordering, profiling, preparation, metrics, models
    plans      named end-to-end queries and jobs, each (spark, folder) -> DataFrame
    streaming  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.2.0"
