"""Declarative table specs.

A spec states each warehouse column once: the source header it comes from, its target
name and its declared type. The projection, the Spark schema and the table DDL all derive
from it, so the three can never disagree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# The nine declared types a column may have, with the Spark type each stands for.
# Bare decimals carry four places, so money and ratios keep their cents.
TYPE_NAMES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "float": T.FloatType(),
    "decimal": T.DecimalType(18, 4),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}

_DECIMAL = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")
_LEGAL_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")


def spark_type(type_name: str, column: str = "?") -> T.DataType:
    """Return the Spark type of a declared type name, or raise naming the column."""
    name = type_name.strip().lower()
    if name in TYPE_NAMES:
        return TYPE_NAMES[name]
    m = _DECIMAL.match(name)
    if m:
        precision, scale = int(m.group(1)), int(m.group(2))
        if 0 < precision <= 38 and scale <= precision:
            return T.DecimalType(precision, scale)
    raise ValueError(f"column {column!r}: unknown type {type_name!r}")


@dataclass(frozen=True)
class ColumnSpec:
    """A warehouse column: its source header, name and type, and other headers that may feed it."""

    source: str
    target: str
    type_name: str
    alternates: tuple[str, ...] = ()

    @property
    def dtype(self) -> T.DataType:
        return spark_type(self.type_name, self.target)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: str | None = "client_id"

    def __post_init__(self):
        if not _LEGAL_NAME.match(self.name):
            raise ValueError(f"illegal table name {self.name!r}")
        seen = set()
        for c in self.columns:
            if not _LEGAL_NAME.match(c.target):
                raise ValueError(f"{self.name}: illegal column name {c.target!r}")
            if c.target in seen:
                raise ValueError(f"{self.name}: column {c.target!r} declared twice")
            seen.add(c.target)
            c.dtype  # validates the type
        if self.partition_by is not None and self.partition_by not in seen:
            raise ValueError(f"{self.name}: partition column {self.partition_by!r} is not declared")

    @property
    def targets(self) -> list[str]:
        return [c.target for c in self.columns]

    @property
    def sources(self) -> list[str]:
        return [c.source for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.target, c.dtype, True) for c in self.columns])

    def column(self, target: str) -> ColumnSpec:
        for c in self.columns:
            if c.target == target:
                return c
        raise KeyError(f"{self.name} has no column {target!r}")

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.target}` {c.dtype.simpleString()}" for c in self.columns)


def table(name: str, columns: str, partition_by: str | None = "client_id") -> TableSpec:
    """Build a spec from lines of ``source header, target, type``.

    The target and type are the last two words of a line; the header is what precedes
    them, so headers with blanks (``ICD10 Code``) are stated as sent. Other forms in which
    a feed may send the header follow it after `` | ``.
    """
    cols = []
    for line in columns.strip().splitlines():
        line = line.strip()
        if not line:
            continue
        headers, target, type_name = line.rsplit(None, 2)
        source, *alternates = headers.split(" | ")
        cols.append(ColumnSpec(source, target, type_name, tuple(alternates)))
    return TableSpec(name, tuple(cols), partition_by)


def mapping_spec(name: str, sources: list[str], targets: list[tuple[str, str]],
                 partition_by: str | None = None) -> TableSpec:
    """Pair the n-th source header with the n-th (target name, type)."""
    if len(sources) != len(targets):
        paired = min(len(sources), len(targets))
        first = repr(sources[paired]) if len(sources) > paired else repr(targets[paired][0])
        raise ValueError(
            f"mapping has {len(sources)} source headers but {len(targets)} targets; {first} has no counterpart"
        )
    cols = []
    for src, (tgt, typ) in zip(sources, targets):
        spark_type(typ, tgt)
        cols.append(ColumnSpec(src, tgt, typ))
    return TableSpec(name, tuple(cols), partition_by)
