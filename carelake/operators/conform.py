"""Conform an extract to a table spec in one projection.

Renaming, typed NULLs for absent headers, conversion and the final column order are
fused into a single ``select``: Catalyst sees one ``Project`` over the scan, prunes
the columns a query does not use down into the reader, and no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.convert import present, value_to_type
from carelake.sources.extract import resolve_headers
from carelake.spec import TableSpec, mapping_spec, spark_type


def source_column(df: DataFrame, header: str) -> Column:
    """Reference an extract column by its exact header, whatever characters it holds."""
    return df[header]


def null_column(dtype: T.DataType = T.StringType()) -> Column:
    """An all-NULL column of the declared type, for a header the extract lacks."""
    return F.lit(None).cast(dtype)


def map_columns(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Expose each source column under its target name, values unchanged."""
    return df.select(*[source_column(df, s).alias(t) for s, t in pairs])


def project_target_schema(df: DataFrame, targets: list[str]) -> DataFrame:
    """Keep exactly the target columns, in declared order."""
    return df.select(*targets)


def conformed_columns(df: DataFrame, spec: TableSpec, cast: bool = True,
                      on_error: str = "null") -> list[Column]:
    """One expression per target column of ``spec``, in declared order."""
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    headers = resolve_headers(df.columns, spec)
    if df.columns and not any(headers.values()):
        raise ValueError(f"{spec.name}: no extract header matches the spec")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        header = headers[c.target]
        if header is None:
            expr = null_column(c.dtype)
        elif not cast:
            expr = source_column(df, header)
        else:
            raw = source_column(df, header)
            expr = value_to_type(raw, types[header], c.dtype)
            if on_error == "fail":
                expr = F.when(present(raw, types[header]) & expr.isNull(), F.raise_error(
                    F.concat(F.lit(f"{spec.name}.{c.target}: cannot convert "), raw.cast("string"),
                             F.lit(f" to {c.dtype.simpleString()}"))
                )).otherwise(expr)
        cols.append(expr.alias(c.target))
    return cols


def conform(df: DataFrame, spec: TableSpec, cast: bool = True, on_error: str = "null") -> DataFrame:
    """Conform an extract to ``spec``: rename, fill absent columns, convert, order.

    With ``cast=False`` present columns keep their extract values (a literal
    projection); absent ones are still typed NULLs.
    """
    if not df.columns:
        raise ValueError(f"{spec.name}: the extract has no header")
    return df.select(*conformed_columns(df, spec, cast, on_error))


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert each column of ``df`` named in ``schema`` to its declared type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        value_to_type(df[f.name], types[f.name], f.dataType).alias(f.name)
        if f.name in types else null_column(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def apply_mapping(df: DataFrame, sources: list[str], targets: list[tuple[str, str]]) -> DataFrame:
    """Conform any extract to a caller's mapping.

    The n-th source header feeds the n-th (target name, type). Unequal lengths and
    unknown types are errors naming the column; absent headers give typed NULLs.
    """
    for name, type_name in targets:
        spark_type(type_name, name)
    spec = mapping_spec("mapping", list(sources), list(targets))
    return conform(df, spec)
