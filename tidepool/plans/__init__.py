"""Named jobs over the lake's inputs; each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that build tables write them below the session's shared folder
(``spark.checkpoint.dir``).
"""
