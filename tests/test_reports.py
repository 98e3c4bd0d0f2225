"""File and table reports against the tables they describe."""

import os
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from tidepool.plans import tables, trips
from tidepool.schemas import TRIP_SCHEMA


def test_file_bounds_are_those_of_each_day(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    report = trips.trips_files_report(spark, base).collect()
    types = {f.name: f.dataType.simpleString() for f in TRIP_SCHEMA.fields}
    found = defaultdict(lambda: [0, 0, []])
    for r in report:
        cell = found[r.pickup_day, r.column_name]
        cell[0], cell[1] = cell[0] + r.record_count, cell[1] + r.null_count
        cell[2] += [b for b in (r.lower_bound, r.upper_bound) if b is not None]
    rows = trips.trips(spark, base).withColumn("day", F.to_date(trips.PICKUP)).toPandas()
    assert len(report) == 19 * len({r.file_path for r in report}) and {d for d, _ in found} == set(rows["day"])
    for (day, name), (records, nulls, bounds) in found.items():
        values = rows.loc[rows["day"] == day, name]
        assert (records, nulls) == (len(values), values.isna().sum())
        read = {"double": float, "bigint": int, "timestamp": pd.Timestamp}.get(types[name], str)
        known = list(values.dropna())
        wanted = [min(known), max(known)] if known else []
        assert [f(map(read, bounds)) for f in (min, max) if bounds] == wanted, (day, name)


def test_descriptions_name_every_fact(spark, data_dir):
    rows = tables.extended_table_descriptions(spark, os.path.join(data_dir, "sf0.001")).collect()
    facts = {(r.table_name, r.section, r.position): (r.name, r.value, r.required, r.comment) for r in rows}
    assert len(facts) == len(rows) == 20 + 2 + 14 + 1 + 4 + 2
    assert facts["trips", "partition", 1] == ("tpep_pickup_datetime", "day", None, None) and facts["trips", "partition", 2][:2] == ("VendorID", "identity")
    assert facts["permits", "property", 1] == ("write.wap.enabled", "true", None, None)
    assert facts["logs", "column", 4] == ("call_stack", "array<string>", False, None) and facts["logs", "column", 1] == ("level", "string", True, None)
    assert [r.name for r in rows if r.comment] == ["distance"]
