"""tidepool: a click-event lake built on Spark.

Streams JSON click messages into versioned Parquet tables with exactly-once
commits, loads, partitions, changes and evolves table data, stages changes for
audit before publishing them, reports on versions and files, runs table
maintenance, and computes counts, profiles, outlier filters and histograms.
Every job is a DataFrame or Structured Streaming plan.
"""

__version__ = "0.1.0"
