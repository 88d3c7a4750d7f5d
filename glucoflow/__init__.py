"""glucoflow: glucose-sensor and insulin-pump analytics on Spark DataFrames.

Layers:
  sources    - reading raw device exports, cleaning them, writing results.
  functions  - Column helpers (time parsing, bands, binning, window-array features).
  operators  - DataFrame -> DataFrame building blocks (series scans, episodes,
               features, scaling, clustering, rules, detection).
  plans      - whole jobs of (spark, data_dir) that read the study tables.
  streaming  - Structured Streaming and incremental versions of the ingest jobs.
"""

__version__ = "0.1.0"
