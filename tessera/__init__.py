"""tessera: feature engineering, profiling and model evaluation on Spark DataFrames.

Every public operator is a plain function from DataFrame(s) to a DataFrame (or a
``Column`` for scalar helpers), so jobs chain with ``DataFrame.transform`` and
Catalyst sees one declarative plan per job.

Layout:

* ``tessera.sources``   - table readers with declared schemas, CSV/JSON/text sources, writers.
* ``tessera.functions`` - column expressions: stable hashing, dates, text cleaning.
* ``tessera.operators`` - reusable DataFrame operators: group features, windows,
  global ranks, profiling, encoders, folds, metrics, models, masks.
* ``tessera.plans``     - end-to-end jobs over the project's tables, one module per domain.
* ``tessera.streaming`` - incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
