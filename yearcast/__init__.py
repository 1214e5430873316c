"""yearcast: song-year regression analytics on Spark.

The library reads exported text lines of labelled timbre features, validates and
de-duplicates them, fits MLlib regressors (mean, elastic net, GLM, random forest,
gradient-boosted trees), tunes tree depth, keeps a model store and reports test
errors as DataFrames: error histograms, per-year error profiles and metrics.

Every operator takes and returns DataFrames and runs on Spark; nothing is
collected to the driver except model-sized values.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
