"""Builders for reference SQL statements (DuckDB dialect) used to check jobs.

The statements read the input tables as views named after them and state
what a job returns, independently of how the job computes it.
"""

from __future__ import annotations


def histogram_sql(source: str, column: str, bins: int, extra_select: str = "") -> str:
    """Equal-width histogram of ``column`` over the rows of ``source`` (a query or view name)."""
    lead = f"{extra_select}, " if extra_select else ""
    return f"""
    SELECT {lead}bins.bin, b.lo + bins.bin * ((b.hi - b.lo) / {bins}) AS lower,
           b.lo + (bins.bin + 1) * ((b.hi - b.lo) / {bins}) AS upper,
           coalesce(c.n, 0) AS row_count
    FROM (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) bins
    CROSS JOIN (SELECT min(x) AS lo, max(x) AS hi
                FROM (SELECT {column} AS x FROM ({source}) WHERE {column} IS NOT NULL AND NOT isnan({column}))) b
    LEFT JOIN (
        SELECT CAST(CASE WHEN b2.hi = b2.lo THEN 0
                         ELSE least(floor((v.x - b2.lo) / ((b2.hi - b2.lo) / {bins})), {bins - 1}) END AS INTEGER) AS bin,
               count(*) AS n
        FROM (SELECT {column} AS x FROM ({source}) WHERE {column} IS NOT NULL AND NOT isnan({column})) v,
             (SELECT min({column}) AS lo, max({column}) AS hi FROM ({source})
              WHERE {column} IS NOT NULL AND NOT isnan({column})) b2
        GROUP BY 1) c ON c.bin = bins.bin
    WHERE b.lo IS NOT NULL
    """


def column_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """One row per (name, type): position, non-NULL count and row count."""
    parts = [
        f"SELECT '{name}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
        f"(SELECT count(\"{name}\") FROM {table}) AS non_null_count, (SELECT count(*) FROM {table}) AS row_count"
        for i, (name, dtype) in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


_CLICK_FIELDS = ("timestamp", "event", "user_id", "site_id", "url", "on_site_seconds", "viewed_percent")
_CLICK_INTS = ("on_site_seconds", "viewed_percent")
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_BAD_TYPES = "('OBJECT', 'ARRAY', 'BOOLEAN')"
_NUMBER_TOKEN = "-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _int_text(value: str, kind: str) -> str:
    # numbers truncate toward zero; text must be an integer; out of range gives NULL
    return (f"CASE WHEN {kind} IN {_NUMBER_TYPES} THEN TRY_CAST(trunc(TRY_CAST({value} AS DOUBLE)) AS INTEGER) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({value}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({value}) AS INTEGER) END")


def decoded_clicks_sql() -> str:
    """DuckDB statement of the strict click decode over view ``click_messages``.

    Returns msg_offset, msg_ts and the seven click columns of accepted
    messages. Text after the object is dropped with a regex, a repeated name
    keeps its last member (``json_each`` lists members in order), and members
    are unwrapped to text before they are aggregated per message.
    """
    columns, broken = [], []
    for f in _CLICK_FIELDS:
        v, k = f"last_{f}_v", f"last_{f}_t"
        if f in _CLICK_INTS:
            columns.append(f"CASE WHEN {k} IS NULL OR {k} = 'NULL' THEN NULL ELSE {_int_text(v, k)} END AS \"{f}\"")
            broken.append(f"coalesce({k} <> 'NULL' AND ({k} IN {_BAD_TYPES} OR ({_int_text(v, k)}) IS NULL), false)")
        else:
            # numbers in text fields keep their spelling: the last member token in the text
            written = f"regexp_extract_all(m.t, '(?:^|[^\\\\])\"{f}\"\\s*:\\s*({_NUMBER_TOKEN})', 1)[-1]"
            columns.append(f"CASE WHEN {k} = 'VARCHAR' THEN {v} WHEN {k} IN {_NUMBER_TYPES} THEN {written} END "
                           f"AS \"{f}\"")
            broken.append(f"coalesce({k} IN {_BAD_TYPES}, false)")
    last = ",\n".join(
        f"arg_max(CASE WHEN e.key = '{f}' THEN e.text END, CASE WHEN e.key = '{f}' THEN e.id END) AS last_{f}_v, "
        f"arg_max(CASE WHEN e.key = '{f}' THEN e.type END, CASE WHEN e.key = '{f}' THEN e.id END) AS last_{f}_t"
        for f in _CLICK_FIELDS)
    allowed = ", ".join(f"'{f}'" for f in _CLICK_FIELDS)
    return f"""
    SELECT d.msg_offset, d.msg_ts, {', '.join(f'd."{f}"' for f in _CLICK_FIELDS)} FROM (
        SELECT m.msg_offset, m.msg_ts, NOT coalesce(m.unknown, false) AND NOT ({' OR '.join(broken)}) AS accepted,
               {', '.join(columns)}
        FROM (
            SELECT o.msg_offset, o.msg_ts, o.t, bool_or(e.key NOT IN ({allowed})) AS unknown, {last}
            FROM (
                SELECT * FROM (
                    SELECT msg_offset, msg_ts, t,
                           CASE WHEN t IS NULL OR trim(t) = '' OR trim(t) = 'null' THEN NULL
                                WHEN json_valid(t) THEN t
                                ELSE regexp_extract(t, '^\\s*(\\{{.*\\}})', 1) END AS j
                    FROM (SELECT msg_offset, msg_ts, try(decode(value)) AS t FROM click_messages))
                WHERE j IS NOT NULL AND j <> '' AND json_valid(j) AND json_type(j) = 'OBJECT'
            ) o LEFT JOIN LATERAL (
                SELECT key, type, id, CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$')
                                           ELSE CAST(value AS VARCHAR) END AS text
                FROM json_each(o.j)) e ON true
            GROUP BY o.msg_offset, o.msg_ts, o.t
        ) m
    ) d WHERE d.accepted"""
