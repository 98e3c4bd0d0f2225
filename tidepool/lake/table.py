"""LakeTable: versioned Parquet data with branches, staging and maintenance."""

from __future__ import annotations

import datetime as dt
import json
import math
import struct
import urllib.parse
import uuid
from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.lake.schema import Schema

UTC = dt.timezone.utc
MAIN = "main"
TARGET_FILE_SIZE = "write.target-file-size-bytes"
DEFAULT_TARGET_FILE_SIZE = 512 * 1024 * 1024
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FILE_TYPE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("partition", T.MapType(T.StringType(), T.StringType())),
    T.StructField("record_count", T.LongType()),
    T.StructField("file_size", T.LongType()),
])

# One row per log entry. kind is one of:
#   snapshot   a new version: files added and removed relative to its parent
#   ref        a branch or tag moved (create, rollback, cherrypick, drop)
#   schema     a table schema definition (meta = schema JSON)
#   spec       a partition spec definition (meta = spec JSON)
#   properties the table properties after a change (meta = JSON object)
#   base       the full live file list of a version whose ancestors expired
#   expire     versions removed from the table (meta = JSON list)
#   drop       the table ended here; a later schema row begins a new one
LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("parent", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("stage_id", T.StringType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("spec_id", T.IntegerType()),
    T.StructField("meta", T.StringType()),
    T.StructField("added", T.ArrayType(FILE_TYPE)),
    T.StructField("removed", T.ArrayType(T.StringType())),
    T.StructField("summary", T.MapType(T.StringType(), T.StringType())),
])
_LOG_FIELDS = [f.name for f in LOG_SCHEMA.fields]


@dataclass(frozen=True)
class PartitionField:
    """A partition column derived from a source column: identity, day or hour (UTC)."""

    source: str
    transform: str = "identity"

    def __post_init__(self):
        if self.transform not in ("identity", "day", "hour"):
            raise ValueError(f"unknown transform {self.transform!r}")


@dataclass(frozen=True)
class Spec:
    spec_id: int
    fields: tuple[tuple[int, str], ...]  # (source column id, transform)

    def to_json(self) -> str:
        return json.dumps({"spec_id": self.spec_id, "fields": [list(f) for f in self.fields]})

    @staticmethod
    def from_json(text: str) -> "Spec":
        d = json.loads(text)
        return Spec(d["spec_id"], tuple((int(a), b) for a, b in d["fields"]))


def _dir_name(source_id: int, transform: str) -> str:
    return f"p{source_id}_{transform}"


def _derive(col: SparkColumn, transform: str, dtype: T.DataType | None = None) -> SparkColumn:
    """Partition value text of a source column under a transform (UTC).

    A text source is read as ``yyyy-MM-dd HH:mm:ss`` time; other text gives NULL.
    """
    if transform in ("day", "hour") and isinstance(dtype, T.StringType):
        shaped = col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
        col = F.when(shaped, F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")))
    if transform == "day":
        return F.date_format(col, "yyyy-MM-dd")
    if transform == "hour":
        return F.date_format(col, "yyyy-MM-dd-HH")
    return col.cast("string")


def _as_utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def _partition_range(transform: str, text: str) -> tuple[dt.datetime, dt.datetime]:
    if transform == "day":
        start = dt.datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=UTC)
        return start, start + dt.timedelta(days=1)
    start = dt.datetime.strptime(text, "%Y-%m-%d-%H").replace(tzinfo=UTC)
    return start, start + dt.timedelta(hours=1)


def _comparable(dtype: T.DataType, text: str, value) -> tuple | None:
    """A partition value and a bound in a form that Python orders as Spark does; None when in doubt."""
    number = isinstance(value, (int, float)) and not isinstance(value, bool) and value == value
    if isinstance(dtype, T.IntegralType) and number:
        return (float(text) if isinstance(value, float) else int(text)), value
    if isinstance(dtype, (T.DoubleType, T.FloatType)) and number and float(text) == float(text):
        # A float column meets a bound as the 32-bit value it holds, widened.
        have = struct.unpack("f", struct.pack("f", float(text)))[0] if isinstance(dtype, T.FloatType) else float(text)
        return have, float(value)
    if isinstance(dtype, T.StringType) and isinstance(value, str):
        return text, value
    if isinstance(dtype, T.BooleanType) and isinstance(value, bool):
        return text.lower() == "true", value
    if isinstance(dtype, T.DateType) and isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return text, value.isoformat()
    return None


def _compare(have, op: str, want) -> bool:
    return {"=": have == want, ">": have > want, ">=": have >= want, "<": have < want, "<=": have <= want}[op]


def _may_match(transform: str, dtype: T.DataType, text: str | None, op: str, value) -> bool:
    """Can a file whose partition value is ``text`` hold a row with ``col <op> value``? True when in doubt."""
    if text is None:
        # NULL never satisfies a comparison, but empty text and text that is no time are filed as NULL too.
        return isinstance(dtype, T.StringType)
    if transform == "identity":
        both = _comparable(dtype, text, value)
        return both is None or _compare(both[0], op, both[1])
    start, end = _partition_range(transform, text)
    want = _as_utc(value)
    return {"=": start <= want < end, ">": end > want, ">=": end > want,
            "<": start < want, "<=": start <= want}[op]


def _must_match(transform: str, dtype: T.DataType, text: str | None, op: str, value) -> bool:
    """Does every row of a file whose partition value is ``text`` satisfy ``col <op> value``? False when in doubt."""
    if text is None:
        return False
    if transform == "identity":
        both = _comparable(dtype, text, value)
        return both is not None and _compare(both[0], op, both[1])
    start, end = _partition_range(transform, text)
    want = _as_utc(value)
    return {"=": False, ">": start > want, ">=": start >= want, "<": end <= want, "<=": end <= want}[op]


_COMPARE = {"=": lambda c, x: c == x, ">": lambda c, x: c > x, ">=": lambda c, x: c >= x,
            "<": lambda c, x: c < x, "<=": lambda c, x: c <= x}


def bounds_condition(bounds: Iterable[tuple[str, str, object]]) -> SparkColumn:
    """The row filter stated by structured (column, op, value) bounds."""
    cond = F.lit(True)
    for name, op, value in bounds:
        cond = cond & _COMPARE[op](F.col(name), F.lit(value))
    return cond


def _relaxed(dtype: T.DataType) -> T.DataType:
    """The type with every nested element, value and field nullable (a valid cast target)."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_relaxed(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_relaxed(dtype.keyType), _relaxed(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _relaxed(f.dataType), True, f.metadata) for f in dtype.fields])
    return dtype


def _jsonable(row: dict) -> dict:
    out = {}
    for k, v in row.items():
        if isinstance(v, dt.datetime):
            v = _as_utc(v).isoformat()
        out[k] = v
    return out


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


_WRITTEN: set[str] = set()  # names of the data folders written by this process; nothing else is ever deleted
DRIVER_DELETE_LIMIT = 1000
LOG_CHECKPOINT_INTERVAL = 100
PILOT_ROWS = 50_000  # rows, about, whose size stands for all in a sized write


def _arrow_uri(path: str) -> str:
    # Spark writes file:/x and s3a://b/x; Arrow's file systems expect file:///x and s3://b/x, URL-encoded.
    path = urllib.parse.quote(path, safe=":/")
    if path.startswith("file:/") and not path.startswith("file:///"):
        return "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path


def _delete_batch(batches):
    import pandas as pd
    from pyarrow import fs as pafs

    for batch in batches:
        done = []
        for path in batch["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(_arrow_uri(path))
            try:
                filesystem.delete_file(inner)
                done.append(True)
            except FileNotFoundError:
                done.append(False)
        yield pd.DataFrame({"path": batch["path"], "deleted": done})


def _delete_files(spark: SparkSession, paths: list[str], driver_limit: int = DRIVER_DELETE_LIMIT) -> int:
    """Delete those files that this process wrote; returns how many existed. Large lists are deleted by the executors.

    A few paths are removed through the driver's Hadoop file system; above
    ``driver_limit`` the list is spread over tasks that delete in parallel.
    """
    paths = [p for p in paths if not _WRITTEN.isdisjoint(p.split("/"))]
    if not paths:
        return 0
    if len(paths) <= driver_limit:
        deleted = 0
        for p in paths:
            fs, jpath = _hadoop_fs(spark, p)
            deleted += bool(fs.delete(jpath, False))
        return deleted
    frame = spark.createDataFrame([(p,) for p in paths], "path string")
    tasks = max(1, min(len(paths) // 100, spark.sparkContext.defaultParallelism * 4))
    done = frame.repartition(tasks).mapInPandas(_delete_batch, "path string, deleted boolean")
    return done.where("deleted").count()


def data_file() -> SparkColumn:
    """The file each row was read from, as a plain path that can be read again.

    Spark reports it URL-encoded; ``url_decode`` would also turn ``+`` into a space.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def latest_rows(df: DataFrame, keys: list[str], order: list[SparkColumn]) -> DataFrame:
    """The row of each key that ``order`` puts last; a busy key sends one row a task."""
    best = F.max_by(F.struct(*(F.col(f"`{c}`") for c in df.columns)), F.struct(*order)).alias("_row")
    return df.groupBy(*(F.col(k).alias(f"_key_{k}") for k in keys)).agg(best).select("_row.*")


class LakeTable:
    """A versioned table rooted at ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._clock = clock or (lambda: dt.datetime.now(UTC))
        self._entries: list[dict] = []
        if path_exists(spark, self._log_dir):
            self._entries = self._read_log()
        self._rebuild()

    def _read_log(self) -> list[dict]:
        """The log rows: the latest log checkpoint, if any, plus the commit files after it."""
        fs, jdir = _hadoop_fs(self.spark, self._log_dir)
        names = [st.getPath().getName() for st in fs.listStatus(jdir)]
        marks = sorted(int(n[len("checkpoint-"):]) for n in names if n.startswith("checkpoint-"))
        since = marks[-1] if marks else 0
        commits = [f"{self._log_dir}/{n}" for n in names
                   if n.endswith(".json") and not n.startswith("_") and int(n[:-len(".json")]) > since]
        rows = []
        if since:
            rows += self.spark.read.schema(LOG_SCHEMA).parquet(f"{self._log_dir}/checkpoint-{since:020d}").collect()
        if commits:
            rows += self.spark.read.schema(LOG_SCHEMA).json(commits).collect()
        return sorted((r.asDict(recursive=True) for r in rows), key=lambda e: e["seq"])

    def checkpoint_log(self) -> None:
        """Write the whole log as one Parquet file so opening the table reads it instead of every commit.

        Written under a folder named for the last sequence number it covers;
        commit files stay, so a reader that misses the checkpoint still sees
        every commit.
        """
        seq = self._entries[-1]["seq"]
        frame = self.spark.createDataFrame([tuple(r[n] for n in _LOG_FIELDS) for r in self._entries], LOG_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").parquet(f"{self._log_dir}/checkpoint-{seq:020d}")

    # ------------------------------------------------------------------ setup
    @property
    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    @property
    def _data_dir(self) -> str:
        return f"{self.root}/data"

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: T.StructType,
               partition_by: Iterable[PartitionField] = (), properties: dict | None = None,
               clock: Callable[[], dt.datetime] | None = None) -> "LakeTable":
        """Open the table at ``root``, creating it (empty, version 1 on main) when missing."""
        table = cls(spark, root, clock)
        if table.exists():
            return table
        sch = Schema.from_struct(schema)
        spec = Spec(1, tuple((sch.column(p.source).id, p.transform) for p in partition_by))
        at = table._now()
        rows = [
            table._row(kind="schema", schema_id=sch.schema_id, meta=sch.to_json(), committed_at=at),
            table._row(kind="spec", spec_id=spec.spec_id, meta=spec.to_json(), committed_at=at),
            table._row(kind="properties", meta=json.dumps(properties or {}), committed_at=at),
            table._row(kind="snapshot", version=table._next_version(), parent=None, ref=MAIN, action="create",
                       schema_id=sch.schema_id, spec_id=spec.spec_id, added=[], removed=[],
                       committed_at=at),
        ]
        table._commit(rows)
        return table

    def exists(self) -> bool:
        return self.schema is not None

    def drop(self) -> int:
        """End the table with all its versions; a missing table is no error. Returns the number of data files deleted.

        Nothing written before can be read afterwards, also not through a new
        table at the same place. Data files of earlier runs are left to the
        storage's own clean-up.
        """
        if not self.exists():
            return 0
        files = sorted({f["path"] for v in self.snapshots for f in self.live_files(v)})
        self._commit([self._row(kind="drop")])
        return _delete_files(self.spark, files)

    # ------------------------------------------------------------------ state
    def _rebuild(self) -> None:
        """Derive the table state from the whole log (when a table is opened)."""
        self._max_version = 0  # version ids are not used again after a drop
        self._forget()
        for e in self._entries:
            self._apply(e)

    def _forget(self) -> None:
        self.schemas: dict[int, Schema] = {}
        self.specs: dict[int, Spec] = {}
        self.properties: dict[str, str] = {}
        self.snapshots: dict[int, dict] = {}
        self.bases: dict[int, list[dict]] = {}
        self.refs: dict[str, int] = {}
        self.ref_kinds: dict[str, str] = {}
        self.moves: list[dict] = []
        self.expired: set[int] = set()
        self.published_stages: set[str] = set()
        self.batch_keys: set[str] = set()
        self.schema = None
        self.spec = None
        self._live_cache: dict[int, dict[str, dict]] = {}

    def _apply(self, e: dict) -> None:
        """Fold one log row into the table state; commits apply only their own rows."""
        kind = e["kind"]
        if kind == "schema":
            s = Schema.from_json(e["meta"])
            self.schemas[s.schema_id] = s
            self.schema = self.schemas[max(self.schemas)]
        elif kind == "spec":
            s = Spec.from_json(e["meta"])
            self.specs[s.spec_id] = s
            self.spec = self.specs[max(self.specs)]
        elif kind == "properties":
            self.properties = json.loads(e["meta"])
        elif kind == "snapshot":
            self.snapshots[e["version"]] = e
            self._max_version = max(self._max_version, e["version"])
            if e["batch_key"]:
                self.batch_keys.add(e["batch_key"])
            if e["ref"]:
                self._move(e["ref"], e["version"], "commit" if e["action"] != "create" else "create", e)
        elif kind == "ref":
            self._move(e["ref"], e["version"], e["action"], e)
            if e["action"] == "cherrypick" and e["stage_id"]:
                self.published_stages.add(e["stage_id"])
        elif kind == "base":
            self.bases[e["version"]] = list(e["added"] or [])
            self._live_cache.clear()
        elif kind == "expire":
            for v in json.loads(e["meta"]):
                self.expired.add(v)
                self.snapshots.pop(v, None)
            self._live_cache.clear()
        elif kind == "drop":
            self._forget()

    def _move(self, ref: str, version: int | None, action: str, e: dict) -> None:
        self.moves.append({"ref": ref, "version": version, "action": action,
                           "at": e["committed_at"], "seq": e["seq"]})
        if action == "drop":
            self.refs.pop(ref, None)
            self.ref_kinds.pop(ref, None)
        else:
            self.refs[ref] = version
            if action == "tag":
                self.ref_kinds[ref] = "TAG"
            else:
                self.ref_kinds.setdefault(ref, "BRANCH")

    def _now(self) -> dt.datetime:
        now = _as_utc(self._clock())
        if self._entries:
            last = _as_utc(self._entries[-1]["committed_at"])
            if now <= last:
                now = last + dt.timedelta(milliseconds=1)
        return now

    def _row(self, **values) -> dict:
        row = {name: None for name in _LOG_FIELDS}
        row.update(values)
        return row

    def _commit(self, rows: list[dict]) -> None:
        """Append log rows atomically as one JSON commit file.

        The file is written under a temporary name and renamed to its
        sequence number; a rename onto an existing commit fails, so two
        writers can never both take the same sequence number.
        """
        seq = (self._entries[-1]["seq"] if self._entries else 0) + 1
        for i, row in enumerate(rows):
            row["seq"] = seq + i
            if row.get("committed_at") is None:
                row["committed_at"] = self._now()
        text = "\n".join(json.dumps(_jsonable(r)) for r in rows) + "\n"
        final = f"{self._log_dir}/{seq:020d}.json"
        temp = f"{self._log_dir}/_tmp-{uuid.uuid4().hex}"
        fs, jtemp = _hadoop_fs(self.spark, temp)
        out = fs.create(jtemp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        _, jfinal = _hadoop_fs(self.spark, final)
        if fs.exists(jfinal) or not fs.rename(jtemp, jfinal):
            fs.delete(jtemp, False)
            raise RuntimeError(f"commit {seq} of {self.root} already exists: another writer committed first")
        self._entries.extend(rows)
        for row in rows:
            self._apply(row)
        if self._entries[-1]["seq"] // LOG_CHECKPOINT_INTERVAL > (seq - 1) // LOG_CHECKPOINT_INTERVAL:
            self.checkpoint_log()

    def _next_version(self) -> int:
        return self._max_version + 1

    # ------------------------------------------------------------------ versions
    def head(self, branch: str = MAIN) -> int | None:
        return self.refs.get(branch)

    def version_of_stage(self, stage_id: str) -> int:
        found = [v for v, e in self.snapshots.items() if e["stage_id"] == stage_id]
        if not found:
            raise KeyError(f"no staged version with id {stage_id!r}")
        return max(found)

    def ancestors(self, version: int) -> list[int]:
        """The version and its present ancestors, newest first."""
        chain = []
        v = version
        while v is not None and v in self.snapshots:
            chain.append(v)
            if v in self.bases:
                break
            v = self.snapshots[v]["parent"]
        return chain

    def live_files(self, version: int) -> list[dict]:
        if version in self._live_cache:
            return list(self._live_cache[version].values())
        if version not in self.snapshots:
            raise KeyError(f"version {version} does not exist or has expired")
        chain = self.ancestors(version)
        live: dict[str, dict] = {}
        oldest = chain[-1]
        if oldest in self.bases:
            live = {f["path"]: f for f in self.bases[oldest]}
            chain = chain[:-1]
        for v in reversed(chain):
            e = self.snapshots[v]
            for p in e["removed"] or []:
                live.pop(p, None)
            for f in e["added"] or []:
                live[f["path"]] = f
        self._live_cache[version] = live
        return list(live.values())

    def ref_name(self, spelling: str) -> str:
        """The ref a name stands for: ``b`` itself, or ``branch_b`` / ``tag_b`` as in ``table.branch_b``."""
        if spelling in self.refs:
            return spelling
        for prefix in ("branch_", "tag_"):
            if spelling.startswith(prefix) and spelling[len(prefix):] in self.refs:
                return spelling[len(prefix):]
        raise KeyError(f"no branch or tag named {spelling!r}")

    def _is_ref(self, version) -> bool:
        return isinstance(version, str) and not version.isdigit()

    def _resolve(self, version=None, branch=None, stage_id=None) -> int:
        """A version id, a ref named as the version (``VERSION AS OF 'b'``), a stage id or a branch."""
        if version is not None:
            return self.refs[self.ref_name(version)] if self._is_ref(version) else int(version)
        if stage_id is not None:
            return self.version_of_stage(stage_id)
        return self.refs[self.ref_name(branch or MAIN)]

    # ------------------------------------------------------------------ reads
    def _read_files(self, files: list[dict], schema: Schema, with_file: bool = False) -> DataFrame:
        """Read data files written under any schema as ``schema``, matching columns by id."""
        groups: dict[int, list[str]] = {}
        for f in files:
            groups.setdefault(f["schema_id"], []).append(f["path"])
        parts = []
        for schema_id, paths in sorted(groups.items()):
            written = self.schemas[schema_id]
            by_id = written.by_id()
            frame = self.spark.read.schema(written.physical_struct()).parquet(*paths)
            cols = []
            for c in schema.columns:
                if c.id in by_id:
                    cols.append(F.col(f"`{by_id[c.id].name}`").cast(_relaxed(c.dtype)).alias(c.name))
                else:
                    cols.append(F.lit(None).cast(_relaxed(c.dtype)).alias(c.name))
            if with_file:
                cols.append(data_file().alias("_file"))
            parts.append(frame.select(*cols))
        if not parts:
            struct = schema.physical_struct()
            if with_file:
                struct = struct.add("_file", T.StringType())
            return self.spark.createDataFrame([], struct)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, version=None, branch: str | None = None, stage_id: str | None = None) -> DataFrame:
        """Rows of a version, branch head or staged version.

        A branch head reads under the table's current schema; a version read
        by id or stage id reads under the schema it was written with.
        """
        v = self._resolve(version, branch, stage_id)
        by_id = (version is not None and not self._is_ref(version)) or stage_id is not None
        schema = self.schemas[self.snapshots[v]["schema_id"]] if by_id else self.schema
        return self._read_files(self.live_files(v), schema)

    def read_with_file(self, version=None, branch: str | None = None) -> DataFrame:
        """Rows of a version or branch head under the current schema, with the data file of each in ``_file``."""
        return self._read_files(self.live_files(self._resolve(version, branch)), self.schema, with_file=True)

    def now(self) -> dt.datetime:
        """The table clock: the current time, after the last commit."""
        return self._now()

    def prune(self, files: list[dict], bounds: Iterable[tuple[str, str, object]]) -> list[dict]:
        """Files whose partition values can satisfy every (column, op, value) bound."""
        bounds = list(bounds)
        kept = []
        for f in files:
            spec = self.specs[f["spec_id"]]
            ok = True
            for name, op, value in bounds:
                col = self.schema.column(name)
                for source_id, transform in spec.fields:
                    if source_id != col.id:
                        continue
                    text = (f["partition"] or {}).get(_dir_name(source_id, transform))
                    if not _may_match(transform, col.dtype, text, op, value):
                        ok = False
                if not ok:
                    break
            if ok:
                kept.append(f)
        return kept

    def wholly_matching(self, files: list[dict], bounds: Iterable[tuple[str, str, object]]) -> list[dict]:
        """Files whose partition values prove that every row satisfies every bound."""
        bounds = list(bounds)
        out = []
        for f in files:
            spec = self.specs[f["spec_id"]]
            proven = []
            for name, op, value in bounds:
                col = self.schema.column(name)
                proven.append(any(
                    _must_match(t, col.dtype, (f["partition"] or {}).get(_dir_name(s, t)), op, value)
                    for s, t in spec.fields if s == col.id))
            if bounds and all(proven):
                out.append(f)
        return out

    def scan(self, bounds: Iterable[tuple[str, str, object]] = (), columns: list[str] | None = None,
             branch: str = MAIN, version=None) -> DataFrame:
        """Read only files that can match the bounds, then apply the exact filter.

        Bounds are structured (column, op, value) with op in = > >= < <=.
        Partition values (identity, day or hour of a column) decide which
        files are opened; the same bounds then filter rows, so the answer
        never depends on the layout.
        """
        bounds = list(bounds)
        v = self._resolve(version, branch)
        files = self.prune(self.live_files(v), bounds)
        df = self._read_files(files, self.schema).where(bounds_condition(bounds))
        return df.select(*columns) if columns else df

    # ------------------------------------------------------------------ writes
    def conform(self, df: DataFrame, by: str = "name") -> DataFrame:
        """Match a DataFrame to the table's columns, by name or by position."""
        cols = self.schema.columns
        if by == "position":
            if len(df.columns) != len(cols):
                raise ValueError(f"insert has {len(df.columns)} columns, table has {len(cols)}")
            placed = df.toDF(*(f"_{i}" for i in range(len(cols))))  # source names may repeat
            return placed.select(*[F.col(f"_{i}").cast(_relaxed(c.dtype)).alias(c.name) for i, c in enumerate(cols)])
        missing = [c.name for c in cols if c.name not in df.columns]
        extra = [n for n in df.columns if n not in self.schema.names]
        if extra:
            raise ValueError(f"columns not in the table: {extra}")
        return df.select(*[
            (F.col(f"`{c.name}`") if c.name not in missing else F.lit(None)).cast(_relaxed(c.dtype)).alias(c.name)
            for c in cols
        ])

    def _checked(self, df: DataFrame) -> DataFrame:
        """Fail the write on a NULL in a required column or list element."""
        out = []
        for c in self.schema.columns:
            col = F.col(f"`{c.name}`")
            if not c.nullable:
                col = F.when(col.isNull(), F.raise_error(F.lit(f"required column {c.name} is NULL"))).otherwise(col)
            if isinstance(c.dtype, T.ArrayType) and not c.dtype.containsNull:
                col = F.when(F.exists(col, lambda x: x.isNull()),
                             F.raise_error(F.lit(f"required element of {c.name} is NULL"))).otherwise(col)
            out.append(col.alias(c.name))
        return df.select(*out)

    def _write_files(self, df: DataFrame, writers: int | None = None,
                     max_records_per_file: int | None = None) -> list[dict]:
        """Write a conformed DataFrame as new data files under the current spec."""
        spec = self.spec
        by_id = self.schema.by_id()
        pcols = []
        for source_id, transform in spec.fields:
            name = _dir_name(source_id, transform)
            pcols.append(name)
            source = by_id[source_id]
            df = df.withColumn(name, _derive(F.col(f"`{source.name}`"), transform, source.dtype))
        if writers and not pcols:
            df = df.repartition(writers)
        elif pcols:
            # Cluster rows by partition so each writer opens few files; AQE
            # splits a hot partition over several writers instead of one. At
            # least one writer per core, so small writes of many partitions
            # are not funnelled through a single task.
            df = df.hint("rebalance", self.spark.sparkContext.defaultParallelism, *pcols)
        name = uuid.uuid4().hex
        _WRITTEN.add(name)
        out = f"{self._data_dir}/{name}"
        writer = df.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", str(int(max_records_per_file)))
        if pcols:
            writer = writer.partitionBy(*pcols)
        writer.parquet(out)
        return self._file_entries(out, self.schema.schema_id, spec.spec_id)

    def _file_entries(self, out: str, schema_id: int, spec_id: int) -> list[dict]:
        """Path, size and row count of every non-empty file below ``out``: one Spark job."""
        written = self.spark.read.schema(self.schemas[schema_id].physical_struct()).parquet(out)
        stats = (
            written.select(data_file().alias("path"), F.col("_metadata.file_size").alias("size"))
            .groupBy("path", "size").count().collect()
        )
        write_dir = out.rsplit("/", 1)[1]
        entries = []
        for r in stats:
            segments = r.path.split("/")
            below = segments[segments.index(write_dir) + 1:-1] if write_dir in segments else []
            partition = {}
            for seg in below:
                if "=" in seg:
                    k, v = seg.split("=", 1)
                    v = urllib.parse.unquote(v)
                    partition[k] = None if v == _NULL_PARTITION else v
            entries.append({"path": r.path, "schema_id": schema_id, "spec_id": spec_id,
                            "partition": partition, "record_count": int(r["count"]), "file_size": int(r.size)})
        return sorted(entries, key=lambda e: e["path"])

    def _snapshot(self, added: list[dict], removed: list[str], action: str, branch: str | None,
                  stage_id: str | None, batch_key: str | None = None, parent: int | None = -1,
                  summary: dict | None = None) -> int:
        if stage_id is not None:
            ref, base = None, self.head(branch or MAIN)
        else:
            ref = branch or MAIN
            if ref not in self.refs:
                raise KeyError(f"no branch named {ref!r}")
            base = self.head(ref)
        version = self._next_version()
        s = {"added-files": str(len(added)), "deleted-files": str(len(removed)),
             "added-records": str(sum(f["record_count"] for f in added))}
        if stage_id is not None:
            s["wap.id"] = stage_id
        s.update(summary or {})
        self._commit([self._row(kind="snapshot", version=version, parent=base if parent == -1 else parent,
                                ref=ref, action=action, stage_id=stage_id, batch_key=batch_key,
                                schema_id=self.schema.schema_id, spec_id=self.spec.spec_id,
                                added=added, removed=list(removed), summary=s)])
        return version

    def _target_size(self) -> int:
        return int(self.properties.get(TARGET_FILE_SIZE, DEFAULT_TARGET_FILE_SIZE))

    def append(self, df: DataFrame, by: str = "name", branch: str | None = MAIN, stage_id: str | None = None,
               batch_key: str | None = None, writers: int | None = None, action: str = "append") -> int | None:
        """Append rows as one version. Skips (returns None) a batch_key already committed."""
        if batch_key is not None and batch_key in self.batch_keys:
            return None
        data = self._checked(self.conform(df, by))
        per_file = None
        if TARGET_FILE_SIZE in self.properties:
            sized_writers, per_file = self._sizing(data)
            writers = writers or sized_writers
        added = self._write_files(data, writers, per_file)
        return self._snapshot(added, [], action, branch, stage_id, batch_key)

    def write_files(self, df: DataFrame, by: str = "name") -> list[dict]:
        """Write rows as data files of this table without committing them."""
        data = self._checked(self.conform(df, by))
        per_file, writers = None, None
        if TARGET_FILE_SIZE in self.properties:
            writers, per_file = self._sizing(data)
        return self._write_files(data, writers, per_file)

    def commit_files(self, added: list[dict], branch: str | None = MAIN, stage_id: str | None = None) -> int:
        """Add already written and checked files as one append version."""
        return self._snapshot(list(added), [], "append", branch, stage_id)

    def overwrite(self, df: DataFrame, branch: str | None = MAIN, batch_key: str | None = None,
                  writers: int | None = None) -> int | None:
        """Replace the branch's rows with ``df`` as one version; old files stay for expiry.

        Skips (returns None) a batch_key already committed.
        """
        if batch_key is not None and batch_key in self.batch_keys:
            return None
        live = self.live_files(self.head(branch or MAIN))
        added = self._write_files(self._checked(self.conform(df)), writers)
        return self._snapshot(added, [f["path"] for f in live], "overwrite", branch, None, batch_key)

    def insert_by_position(self, df: DataFrame, **kwargs) -> int | None:
        return self.append(df, by="position", **kwargs)

    def _bytes_per_row(self, data: DataFrame) -> float:
        """Parquet bytes per row: from the table's files, else from a pilot write of rows drawn from the whole input."""
        files = {f["path"]: f for v in self.refs.values() for f in self.live_files(v)}.values()
        rows = sum(f["record_count"] for f in files)
        if rows:
            return sum(f["file_size"] for f in files) / rows
        pilot = f"{self.root}/_pilot/{uuid.uuid4().hex}"
        share = min(1.0, PILOT_ROWS / max(data.count(), 1))
        # All tasks draw; only the drawn rows meet in one file.
        data.sample(share, seed=1).repartition(1).write.parquet(pilot)
        stats = self.spark.read.parquet(pilot).select(F.col("_metadata.file_size").alias("size")) \
            .groupBy("size").count().collect()
        fs, jpath = _hadoop_fs(self.spark, pilot)
        fs.delete(jpath, True)
        count = sum(r["count"] for r in stats)
        return (sum(r["size"] for r in stats) / count) if count else 1.0

    def _sizing(self, data: DataFrame) -> tuple[int | None, int]:
        """(writers, rows per file) so files land near the table's target size.

        Unpartitioned data is spread evenly over ceil(bytes / target) writers,
        each writing about one full file; partitioned data keeps its
        clustering and only caps rows per file.
        """
        target = self._target_size() * 0.9
        per_row = self._bytes_per_row(data)
        per_file = max(1, int(target / per_row))
        if self.spec.fields:
            return None, per_file
        rows = data.count()
        writers = max(1, math.ceil(rows * per_row / target))
        return writers, max(per_file, math.ceil(rows / writers))

    def truncate(self, branch: str = MAIN) -> int:
        """Empty the branch, keeping schema and layout."""
        live = self.live_files(self.head(branch))
        return self._snapshot([], [f["path"] for f in live], "delete", branch, None)

    def delete_where(self, predicate: SparkColumn, branch: str | None = MAIN, stage_id: str | None = None) -> int:
        """Delete rows where ``predicate`` is TRUE; NULL keeps the row.

        Files whose rows all match leave the version without being rewritten;
        files with some matches are rewritten without them; other files stay.
        One Spark job counts matches per file, reading only the predicate's columns.
        """
        live = self.live_files(self.head(branch or MAIN))
        return self._delete(predicate, live, [], branch, stage_id)

    def delete_bounds(self, bounds: Iterable[tuple[str, str, object]], branch: str | None = MAIN,
                      stage_id: str | None = None) -> int:
        """Delete rows satisfying every (column, op, value) bound.

        Partition values settle most files without reading them: a file that
        cannot hold a matching row stays, a file whose partition lies wholly
        inside the bounds leaves the version unread and unrewritten. Only
        files straddling a bound are scanned.
        """
        bounds = list(bounds)
        live = self.live_files(self.head(branch or MAIN))
        candidates = self.prune(live, bounds)
        whole = self.wholly_matching(candidates, bounds)
        whole_paths = {f["path"] for f in whole}
        straddling = [f for f in candidates if f["path"] not in whole_paths]
        return self._delete(bounds_condition(bounds), straddling, sorted(whole_paths), branch, stage_id)

    def _delete(self, predicate: SparkColumn, files: list[dict], dropped: list[str], branch: str | None,
                stage_id: str | None) -> int:
        hit = F.coalesce(predicate, F.lit(False))
        by_path = {f["path"]: f for f in files}
        counts = []
        if files:
            counts = (
                self._read_files(files, self.schema, with_file=True)
                .groupBy("_file").agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("rows"))
                .where(F.col("hits") > 0).collect()
            )
        dropped = list(dropped) + [r["_file"] for r in counts if r["hits"] == r["rows"]]
        partial = [r["_file"] for r in counts if r["hits"] < r["rows"]]
        added = []
        if partial:
            keep = self._read_files([by_path[p] for p in partial], self.schema).where(~hit)
            added = self._write_files(keep)
        action = "overwrite" if partial else "delete"
        return self._snapshot(added, dropped + partial, action, branch, stage_id)

    def update(self, assignments: dict[str, SparkColumn], where: SparkColumn | None = None,
               branch: str | None = MAIN, stage_id: str | None = None) -> int:
        """Set columns from expressions over the old row (cast to the column type) as one version.

        With a ``where`` condition (NULL counts as false) only files holding a
        matching row are rewritten; the others stay in the new version as they are.
        """
        base = self.head(branch or MAIN)
        files = self.live_files(base)
        cond = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
        if where is not None and files:
            hit = {r["_file"] for r in self._read_files(files, self.schema, with_file=True)
                   .where(cond).select("_file").distinct().collect()}
            files = [f for f in files if f["path"] in hit]
        if not files:
            return self._snapshot([], [], "overwrite", branch, stage_id)
        df = self._read_files(files, self.schema)
        new = df.select(*[
            (F.when(cond, assignments[c.name]).otherwise(F.col(f"`{c.name}`")) if c.name in assignments
             else F.col(f"`{c.name}`")).cast(_relaxed(c.dtype)).alias(c.name)
            for c in self.schema.columns
        ])
        added = self._write_files(self._checked(new))
        return self._snapshot(added, [f["path"] for f in files], "overwrite", branch, stage_id)

    def merge_latest(self, df: DataFrame, keys: list[str], order: list[SparkColumn], batch_key: str | None = None) -> int | None:
        """Keep one row for each key (NULL equals NULL): the one that ``order`` puts last, of the table's and ``df``'s rows.

        Only files holding one of the keys are rewritten. ``order`` must leave
        no ties; then the result does not depend on how rows arrive in
        batches. Skips (returns None) a batch_key already committed.
        """
        if batch_key is not None and batch_key in self.batch_keys:
            return None
        new = latest_rows(self.conform(df), keys, order)
        files = self.live_files(self.head())
        if files:
            rows, wanted = self._read_files(files, self.schema, with_file=True), new.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
            same = F.lit(True)
            for k in keys:
                same = same & rows[k].eqNullSafe(wanted[f"_new_{k}"])
            hit = {r["_file"] for r in rows.join(wanted, same, "left_semi").select("_file").distinct().collect()}
            files = [f for f in files if f["path"] in hit]
        if files:
            new = latest_rows(self._read_files(files, self.schema).unionByName(new), keys, order)
        return self._snapshot(self._write_files(self._checked(new)), [f["path"] for f in files], "overwrite", MAIN, None, batch_key)

    def merge_export(self, df: DataFrame, day: dt.date, start: str = "valid_from", end: str = "valid_to") -> int | None:
        """Make the current rows, those without an ``end`` date, the rows of the full export ``df``, as one version.

        Rows that the export lacks end on ``day``; rows that only it holds
        start on ``day``; a row that both hold stays as it is. Rows are equal
        when all columns but the two dates are, NULL equal to NULL; repeated
        rows of ``df`` count once. Only files holding a row that ends are
        rewritten. Returns None if the export changes nothing.
        """
        state = F.struct(*(F.col(f"`{c}`") for c in self.schema.names if c not in (start, end))).alias("_state")
        export = self.conform(df.distinct().withColumn(start, F.lit(day)).withColumn(end, F.lit(None))).select("*", state)
        held = export.select("_state", F.lit(True).alias("_held"))
        files = self.live_files(self.head())
        current = self._read_files(files, self.schema, with_file=True).where(F.col(end).isNull()).select("_file", state)
        hit = {r["_file"] for r in current.join(held, "_state", "left_anti").select("_file").distinct().collect()}
        files = [f for f in files if f["path"] in hit]
        new = export.join(current, "_state", "left_anti").drop("_state")
        if not files and new.isEmpty():
            return None
        if files:
            ends = F.when(F.col(end).isNull() & F.col("_held").isNull(), F.lit(day)).otherwise(F.col(end))
            old = self._read_files(files, self.schema).select("*", state).join(held, "_state", "left")
            new = new.unionByName(old.withColumn(end, ends).drop("_state", "_held"))
        return self._snapshot(self._write_files(self._checked(new)), [f["path"] for f in files], "overwrite", MAIN, None)

    # ------------------------------------------------------------------ schema and layout
    def _evolve(self, new: Schema) -> int:
        """Record a new schema and a version with the same files."""
        self._commit([self._row(kind="schema", schema_id=new.schema_id, meta=new.to_json())])
        head = self.head(MAIN)
        return self._snapshot([], [], "schema", MAIN, None, summary={"schema-id": str(new.schema_id),
                                                                     "same-files-as": str(head)})

    def rename_column(self, old: str, new: str) -> int:
        return self._evolve(self.schema.rename(old, new))

    def comment_column(self, name: str, text: str | None) -> int:
        return self._evolve(self.schema.comment(name, text))

    def widen_column(self, name: str, dtype: T.DataType) -> int:
        return self._evolve(self.schema.widen(name, dtype))

    def move_column(self, name: str, after: str | None) -> int:
        return self._evolve(self.schema.move_after(name, after))

    def add_column(self, name: str, dtype: T.DataType, after: str | None = None) -> int:
        return self._evolve(self.schema.add(name, dtype, after))

    def set_partitioning(self, fields: Iterable[PartitionField]) -> None:
        """New writes use this layout; files already written keep theirs."""
        spec = Spec(max(self.specs) + 1, tuple((self.schema.column(p.source).id, p.transform) for p in fields))
        self._commit([self._row(kind="spec", spec_id=spec.spec_id, meta=spec.to_json())])

    def set_property(self, key: str, value: str) -> None:
        self._commit([self._row(kind="properties", meta=json.dumps({**self.properties, key: str(value)}))])

    def unset_property(self, key: str) -> None:
        props = {k: v for k, v in self.properties.items() if k != key}
        self._commit([self._row(kind="properties", meta=json.dumps(props))])

    # ------------------------------------------------------------------ refs
    def create_branch(self, name: str, version: int | None = None) -> None:
        if name in self.refs:
            return
        target = self.head(MAIN) if version is None else version
        self._commit([self._row(kind="ref", ref=name, version=target, action="create")])

    def create_tag(self, name: str, version: int) -> None:
        self._commit([self._row(kind="ref", ref=name, version=version, action="tag")])

    def drop_branch(self, name: str) -> None:
        if name == MAIN:
            raise ValueError("main cannot be dropped")
        if name not in self.refs:
            raise KeyError(f"no branch named {name!r}")
        self._commit([self._row(kind="ref", ref=name, version=None, action="drop")])

    def rollback(self, version: int) -> None:
        """Point main at an earlier version; history gains an entry with the old id."""
        if version not in self.snapshots:
            raise KeyError(f"version {version} does not exist")
        self._commit([self._row(kind="ref", ref=MAIN, version=version, action="rollback")])

    def fast_forward(self, branch: str) -> int:
        """Move main to a branch head when main's head is one of its ancestors."""
        target = self.head(branch)
        if self.head(MAIN) not in self.ancestors(target):
            raise ValueError(f"main has moved since {branch!r} forked; cannot fast-forward")
        self._commit([self._row(kind="ref", ref=MAIN, version=target, action="fast_forward")])
        return target

    def publish(self, version: int | None = None, stage_id: str | None = None) -> int:
        """Apply one staged or branch commit to main.

        Fast-forward when its parent is main's head; replay it as an append
        (same files, no rewrite) when it only adds files; otherwise refuse.
        A stage id is published at most once.
        """
        if stage_id is not None:
            if stage_id in self.published_stages:
                raise ValueError(f"stage {stage_id!r} was already published")
            version = self.version_of_stage(stage_id)
        snap = self.snapshots[version]
        head = self.head(MAIN)
        if snap["parent"] == head:
            self._commit([self._row(kind="ref", ref=MAIN, version=version, action="cherrypick",
                                    stage_id=snap["stage_id"])])
            return version
        if not snap["removed"]:
            new = self._snapshot(list(snap["added"]), [], "append", MAIN, None,
                                 summary={"source-snapshot-id": str(version)})
            if snap["stage_id"]:
                self._commit([self._row(kind="ref", ref=MAIN, version=new, action="cherrypick",
                                        stage_id=snap["stage_id"])])
            return new
        raise ValueError(f"version {version} removes files and its parent is not main's head")

    # ------------------------------------------------------------------ maintenance
    def rewrite(self, files: list[dict] | None = None, target_file_size: int | None = None,
                branch: str = MAIN) -> int | None:
        """Rewrite files (all live ones by default) into the current layout and size, as one version."""
        live = self.live_files(self.head(branch))
        files = live if files is None else files
        if not files:
            return None
        target = target_file_size or self._target_size()
        rows = sum(f["record_count"] for f in files)
        size = sum(f["file_size"] for f in files)
        df = self._read_files(files, self.schema)
        per_file = max(1, int(target * 0.9 / (size / rows))) if rows else None
        writers = None
        if not self.spec.fields and rows:
            writers = max(1, math.ceil(size / (target * 0.9)))
        added = self._write_files(df, writers, per_file)
        return self._snapshot(added, [f["path"] for f in files], "replace", branch, None)

    def cluster(self, columns: list[str], target_file_size: int) -> int | None:
        """Rewrite all files of a table without partitions in order of ``columns``, as one version.

        Tasks get ranges of all the columns together, so name further ones
        where many rows share a value of the first: it then fills several files.
        """
        if self.spec.fields:
            raise ValueError("only a table without partitions can be clustered")
        live = self.live_files(self.head())
        rows, size = sum(f["record_count"] for f in live), sum(f["file_size"] for f in live)
        if not rows:
            return None
        # Ranges come from a sample: most stay below the row limit, which keeps any file near the target.
        ordered = self._read_files(live, self.schema).repartitionByRange(math.ceil(size / (target_file_size * 0.9)), *columns).sortWithinPartitions(*columns)
        added = self._write_files(ordered, None, max(1, int(target_file_size * 1.1 * rows / size)))
        return self._snapshot(added, [f["path"] for f in live], "replace", MAIN, None)

    def compact(self, target_file_size: int, min_ratio: float = 0.75, branch: str = MAIN) -> int | None:
        """Merge files smaller than ``min_ratio`` x target, partition by partition."""
        small = [f for f in self.live_files(self.head(branch)) if f["file_size"] < target_file_size * min_ratio]
        by_part: dict[tuple, list[dict]] = {}
        for f in small:
            by_part.setdefault((f["spec_id"], tuple(sorted((f["partition"] or {}).items()))), []).append(f)
        chosen = [f for group in by_part.values() if len(group) > 1 for f in group]
        if not chosen:
            return None
        return self.rewrite(chosen, target_file_size, branch)

    def expire(self, older_than: dt.datetime, retain_last: int = 1,
               driver_delete_limit: int = DRIVER_DELETE_LIMIT) -> dict:
        """Drop versions older than the cutoff, keeping ref heads and the last n of main.

        Unpublished staged versions expire by age alone. Data files that no
        kept version uses are deleted; only files this table wrote below its
        own data folder are ever removed.
        """
        cutoff = _as_utc(older_than)
        kept = set(self.refs.values())
        kept.update(self.ancestors(self.head(MAIN))[:max(1, retain_last)])
        kept.update(v for v, e in self.snapshots.items() if _as_utc(e["committed_at"]) >= cutoff)
        return self.drop_versions(set(self.snapshots) - kept, driver_delete_limit)

    def drop_versions(self, versions: Iterable[int], driver_delete_limit: int = DRIVER_DELETE_LIMIT) -> dict:
        """Remove versions that no ref points to, and the data files that only they use.

        Files written by earlier runs are not deleted but listed in
        ``left_paths``, for the storage's own clean-up.
        """
        expired = sorted(versions)
        if held := set(expired) & set(self.refs.values()):
            raise ValueError(f"versions {sorted(held)} are the heads of branches or tags")
        kept = set(self.snapshots) - set(expired)
        keep_paths = {f["path"] for v in kept for f in self.live_files(v)}
        drop_paths = sorted({f["path"] for v in expired for f in self.live_files(v)} - keep_paths)
        bases = []
        for v in sorted(kept):
            parent = self.snapshots[v]["parent"]
            if v not in self.bases and parent is not None and (parent in expired or parent not in self.snapshots):
                bases.append(self._row(kind="base", version=v, added=self.live_files(v)))
        self._commit(bases + [self._row(kind="expire", meta=json.dumps(expired))])
        own = [p for p in drop_paths if p.startswith(self._data_dir) or f"{self._data_dir}/" in p]
        deleted = _delete_files(self.spark, own, driver_delete_limit)
        return {"expired_versions": len(expired), "kept_versions": len(kept), "deleted_files": deleted, "deleted_paths": drop_paths,
                "left_paths": [p for p in drop_paths if _WRITTEN.isdisjoint(p.split("/"))]}

    # ------------------------------------------------------------------ reports
    def snapshots_report(self) -> DataFrame:
        """Every present version, staged ones too, newest first."""
        rows = [(v, e["parent"], e["committed_at"], e["action"], e["ref"], e["stage_id"],
                 len(e["added"] or []), len(e["removed"] or []), dict(e["summary"] or {}))
                for v, e in self.snapshots.items()]
        df = self.spark.createDataFrame(rows, "snapshot_id long, parent_id long, committed_at timestamp, "
                                              "operation string, branch string, wap_id string, added_files int, "
                                              "deleted_files int, summary map<string,string>")
        return df.orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())

    def history_report(self) -> DataFrame:
        """Each time main moved, with whether the version is still an ancestor of main."""
        current = set(self.ancestors(self.head(MAIN))) if self.head(MAIN) else set()
        rows = [(m["at"], m["version"], self.snapshots.get(m["version"], {}).get("parent"),
                 m["version"] in current, m["action"])
                for m in self.moves if m["ref"] == MAIN and m["action"] != "drop"]
        return self.spark.createDataFrame(rows, "made_current_at timestamp, snapshot_id long, parent_id long, "
                                                "is_current_ancestor boolean, action string")

    def refs_report(self) -> DataFrame:
        rows = [(name, self.ref_kinds.get(name, "BRANCH"), v) for name, v in sorted(self.refs.items())]
        return self.spark.createDataFrame(rows, "name string, type string, snapshot_id long")

    def files_report(self, version=None, branch: str | None = MAIN) -> DataFrame:
        """Live data files of a version: path, partition, rows and bytes."""
        v = self._resolve(version, branch)
        rows = [(f["path"], f["spec_id"], dict(f["partition"] or {}), f["record_count"], f["file_size"])
                for f in self.live_files(v)]
        return self.spark.createDataFrame(rows, "file_path string, spec_id int, partition map<string,string>, "
                                                "record_count long, file_size_in_bytes long")

    def partitions_report(self, version=None, branch: str | None = MAIN) -> DataFrame:
        """Rows and files per (layout, partition value) of a version."""
        v = self._resolve(version, branch)
        agg: dict[tuple, list[int]] = {}
        for f in self.live_files(v):
            spec = self.specs[f["spec_id"]]
            layout = ",".join(t if t != "identity" else self.schema.by_id()[s].name for s, t in spec.fields) \
                or "unpartitioned"
            key = (layout, tuple(sorted((f["partition"] or {}).items())))
            acc = agg.setdefault(key, [0, 0, 0])
            acc[0] += f["record_count"]
            acc[1] += 1
            acc[2] += f["file_size"]
        rows = [(layout, dict(part), r, n, b) for (layout, part), (r, n, b) in agg.items()]
        return self.spark.createDataFrame(rows, "layout string, partition map<string,string>, record_count long, "
                                                "file_count long, total_bytes long")

    def partition_key(self, source: str, transform: str = "identity") -> str:
        """Name under which files record the partition value of ``transform(source)``."""
        return _dir_name(self.schema.column(source).id, transform)

    def describe(self) -> DataFrame:
        """Columns of the current schema: position, name, type and comment."""
        rows = [(c.name, i + 1, c.dtype.simpleString(), c.comment) for i, c in enumerate(self.schema.columns)]
        return self.spark.createDataFrame(rows, "col_name string, position int, data_type string, comment string")

    def describe_fully(self) -> DataFrame:
        """Columns, partition layout and properties, one fact a row; position counts within each section."""
        rows = [("column", i, c.name, c.dtype.simpleString(), not c.nullable, c.comment) for i, c in enumerate(self.schema.columns, 1)]
        names = self.schema.by_id()
        rows += [("partition", i, names[source].name, transform, None, None) for i, (source, transform) in enumerate(self.spec.fields, 1)]
        rows += [("property", i, key, value, None, None) for i, (key, value) in enumerate(sorted(self.properties.items()), 1)]
        return self.spark.createDataFrame(rows, "section string, position int, name string, value string, required boolean, comment string")
