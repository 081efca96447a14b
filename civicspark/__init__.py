"""civicspark: survey wellbeing analytics on Spark DataFrames.

The package enriches survey responses with yearly and ward-year context from
civic feeds (crime, crashes, traffic counts), cleans and gap-fills them, slices
them into demographic segments, reports how the ordinal happiness score is
distributed and how it moves over survey waves, and trains a multiclass
gradient-boosted tree model whose feature importances explain the score.

Sub-packages:
    sources     declared schemas, readers, versioned table store, ingestion jobs
    functions   column expressions (time parsing, ward cleaning, binning, ...)
    operators   DataFrame -> DataFrame building blocks
    plans       end-to-end jobs, each a function of (spark, data_root)
    streaming   Structured Streaming jobs with idempotent upserts
"""

__version__ = "0.1.0"
