"""Random sequences of table changes against a list model of the rows."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.lake import LakeTable, PartitionField

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("k", T.LongType())])

ops = st.lists(
    st.one_of(
        st.tuples(st.just("append"), st.lists(st.integers(0, 3), min_size=0, max_size=4)),
        st.tuples(st.just("delete"), st.integers(0, 3)),
        st.tuples(st.just("stage_delete"), st.integers(0, 3)),
        st.tuples(st.just("rollback"), st.integers(0, 10)),
        st.tuples(st.just("expire"), st.integers(1, 3)),
    ),
    min_size=1, max_size=5,
)
_runs = itertools.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=ops)
def test_changes_match_a_list_model(spark, work_dir, steps):
    table = LakeTable.create(spark, f"{work_dir}/t{next(_runs)}", SCHEMA, [PartitionField("k")])
    model: list[tuple[int, int]] = []
    history = [(table.head(), list(model))]
    next_id = itertools.count()
    for op, arg in steps:
        if op == "append":
            rows = [(next(next_id), k) for k in arg]
            table.append(spark.createDataFrame(rows, SCHEMA))
            model = model + rows
        elif op == "delete":
            table.delete_where(F.col("k") == arg)
            model = [r for r in model if r[1] != arg]
        elif op == "stage_delete":
            stage = f"s{next(next_id)}"
            table.delete_where(F.col("k") == arg, stage_id=stage)
            assert sorted(tuple(r) for r in table.read().collect()) == sorted(model)
            table.publish(stage_id=stage)
            model = [r for r in model if r[1] != arg]
        elif op == "rollback":
            present = [(v, rows) for v, rows in history if v in table.snapshots]
            v, rows = present[arg % len(present)]
            table.rollback(v)
            model = list(rows)
        elif op == "expire":
            table.expire(older_than=table.now(), retain_last=arg)
        history.append((table.head(), list(model)))
        assert sorted(tuple(r) for r in table.read().collect()) == sorted(model), (op, arg)
    reopened = LakeTable(spark, table.root)
    assert sorted(tuple(r) for r in reopened.read().collect()) == sorted(model)
