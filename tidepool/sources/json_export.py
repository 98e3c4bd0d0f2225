"""Multi-line JSON exports: one JSON array of objects per document."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _frame_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Wrap one partition's object lines into a single JSON array document.
    first = True
    pending = None
    for batch in batches:
        for line in batch["line"]:
            if pending is not None:
                yield pd.DataFrame({"value": [("[" if first else ",") + pending]})
                first = False
            pending = line
    if pending is not None:
        yield pd.DataFrame({"value": [("[" if first else ",") + pending + "]"]})


def write_json_array_documents(df: DataFrame, path: str) -> None:
    """Write each partition as one multi-line JSON document: an array, one object per line.

    NULL fields are omitted from the objects. Objects are rendered on the JVM
    with ``to_json``; Python only adds the brackets and commas. A reader
    parses each document whole (one task per document), so the number of
    documents follows the number of partitions.
    """
    lines = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("line"))
    framed = lines.mapInPandas(_frame_documents, "value string")
    framed.write.text(path)
