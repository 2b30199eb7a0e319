"""anomspark: anomaly detection on large tables and event logs, written as Spark jobs.

Detectors flag rare or unseen categories (empirical and conditional probability),
numeric outliers (Tukey fences, z-scores), bursts of activity (exponentially
weighted Bollinger bands) and isolated records (exact grid-based DBSCAN).  The
preparation they need -- log parsing, profiling, missing-data handling,
splitting, scaling, encoding and k-means -- is expressed as DataFrame
transformations that chain with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
