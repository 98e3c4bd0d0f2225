"""Multi-line JSON array documents: one per partition, empty partitions included."""

from pyspark.sql import functions as F

from tidepool.sources.json_export import write_json_array_documents
from tidepool.sources.tables import read_json_document


def test_documents_round_trip_with_empty_partitions(spark, work_dir):
    # Made-up rows with an apostrophe, a leading zero, a NULL and non-ASCII text.
    rows = [("Queens", "07040", "Mayor's Office"), (None, "10001", 'café, "quoted"'), ("Bronx", None, "x")]
    df = spark.createDataFrame(rows * 5, "borough string, zipcode_s string, eventagency string").repartition(12)
    write_json_array_documents(df, f"{work_dir}/export")
    back = read_json_document(spark, f"{work_dir}/export")
    assert "_corrupt_record" not in back.columns
    got = sorted((tuple(r) for r in back.select("borough", "zipcode_s", "eventagency").collect()), key=repr)
    assert got == sorted(rows * 5, key=repr)
    assert back.where(F.col("borough").isNull()).count() == 5
