"""Table schemas with stable column ids."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

_WIDENINGS = {("int", "bigint"), ("float", "double"), ("int", "double"), ("bigint", "double"),
              ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"), ("tinyint", "int"),
              ("tinyint", "bigint")}


@dataclass(frozen=True)
class Column:
    id: int
    name: str
    dtype: T.DataType
    nullable: bool = True
    comment: str | None = None

    def struct_field(self) -> T.StructField:
        meta = {"comment": self.comment} if self.comment is not None else {}
        return T.StructField(self.name, self.dtype, self.nullable, meta)

    def to_json(self) -> dict:
        return {"id": self.id, "name": self.name, "type": self.dtype.jsonValue(),
                "nullable": self.nullable, "comment": self.comment}

    @staticmethod
    def from_json(d: dict) -> "Column":
        return Column(d["id"], d["name"], T._parse_datatype_json_value(d["type"]), d["nullable"], d.get("comment"))


@dataclass(frozen=True)
class Schema:
    schema_id: int
    columns: tuple[Column, ...]
    last_column_id: int = field(default=0)

    @staticmethod
    def from_struct(struct: T.StructType, schema_id: int = 1) -> "Schema":
        cols = tuple(
            Column(i + 1, f.name, f.dataType, f.nullable, (f.metadata or {}).get("comment"))
            for i, f in enumerate(struct.fields)
        )
        return Schema(schema_id, cols, len(cols))

    def struct(self) -> T.StructType:
        return T.StructType([c.struct_field() for c in self.columns])

    def physical_struct(self) -> T.StructType:
        # Data files never enforce NOT NULL; the write checks do.
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def by_id(self) -> dict[int, Column]:
        return {c.id: c for c in self.columns}

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"no column {name!r}; columns are {self.names}")

    def to_json(self) -> str:
        return json.dumps({"schema_id": self.schema_id, "last_column_id": self.last_column_id,
                           "columns": [c.to_json() for c in self.columns]})

    @staticmethod
    def from_json(text: str) -> "Schema":
        d = json.loads(text)
        return Schema(d["schema_id"], tuple(Column.from_json(c) for c in d["columns"]), d["last_column_id"])

    # --- evolution: each returns a new schema with the next id --------------
    def _next(self, columns, last=None) -> "Schema":
        return Schema(self.schema_id + 1, tuple(columns), self.last_column_id if last is None else last)

    def rename(self, old: str, new: str) -> "Schema":
        if new in self.names:
            raise ValueError(f"column {new!r} already exists")
        self.column(old)
        return self._next(replace(c, name=new) if c.name == old else c for c in self.columns)

    def comment(self, name: str, text: str | None) -> "Schema":
        self.column(name)
        return self._next(replace(c, comment=text) if c.name == name else c for c in self.columns)

    def widen(self, name: str, dtype: T.DataType) -> "Schema":
        col = self.column(name)
        old, new = col.dtype.simpleString(), dtype.simpleString()
        if old != new and (old, new) not in _WIDENINGS:
            raise ValueError(f"cannot change {name} from {old} to {new}: only widening is allowed")
        return self._next(replace(c, dtype=dtype) if c.name == name else c for c in self.columns)

    def move_after(self, name: str, after: str | None) -> "Schema":
        col = self.column(name)
        rest = [c for c in self.columns if c.name != name]
        if after is None:
            return self._next([col] + rest)
        idx = [c.name for c in rest].index(after)
        return self._next(rest[: idx + 1] + [col] + rest[idx + 1:])

    def add(self, name: str, dtype: T.DataType, after: str | None = None, nullable: bool = True,
            comment: str | None = None) -> "Schema":
        if name in self.names:
            raise ValueError(f"column {name!r} already exists")
        new_id = self.last_column_id + 1
        col = Column(new_id, name, dtype, nullable, comment)
        cols = list(self.columns)
        if after is None:
            cols.append(col)
        else:
            idx = [c.name for c in cols].index(after)
            cols.insert(idx + 1, col)
        return self._next(cols, new_id)
