"""patchframe: Spark-native analytics for labelled cell image patches.

The package turns raw label rows, PNG patch files, training logs, tuning
trial documents and model scores into clean tables, profiles, splits,
pixel features, augmented training batches, trained models and
evaluation reports.  Every operator takes and returns Spark DataFrames;
heavy pixel and training arithmetic runs in Arrow-batched NumPy kernels
on the executors.

Layout:

* ``sources``   - declared schemas and readers/writers for tables, CSV
  reports, zip archives, the model store and trial documents.
* ``functions`` - column expressions (image keys, seeded draws, prediction
  rules) and the small NumPy kernels used inside tasks.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - jobs that read a folder of tables and run one query.
* ``streaming`` - Structured Streaming jobs that keep tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
