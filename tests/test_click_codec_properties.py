"""Random click-like messages: the Spark decode agrees with the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.strict_click_json import FIELDS, decode
from tidepool.functions.clicks import with_decoded

names = st.sampled_from(list(FIELDS) + ["Event", "extra", "USER_ID"])
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2 ** 40), 2 ** 40), st.floats(-1e6, 1e6, allow_nan=False),
    st.text(max_size=12), st.integers(-99999, 99999).map(str), st.sampled_from(["5.5", " 12", "+7", "1e3", ""]),
)
values = st.one_of(scalars, st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))


@st.composite
def message(draw):
    # Made-up message bodies for the test: pairs may repeat a name.
    pairs = draw(st.lists(st.tuples(names, values), max_size=8))
    body = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    tail = draw(st.sampled_from(["", "", " trailing", "  "]))
    return (body + tail).encode("utf-8")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(message(), min_size=50, max_size=120))
def test_decode_agrees_with_rules(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "msg_offset bigint, value binary")
    got = {r.msg_offset: r for r in with_decoded(df).collect()}
    for i, value in enumerate(batch):
        status, row = decode(value)
        assert got[i]._status == status, (value, got[i]._reason)
        if status == "click":
            assert tuple(got[i][c] for c in FIELDS) == row, value
