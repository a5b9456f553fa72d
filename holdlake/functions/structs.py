"""Flattening nested records into leaf columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def leaf_columns(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all non-struct fields, depth first, in schema order."""
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            out.extend(leaf_columns(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten_structs(df: DataFrame, sep: str = "_", keep: list[str] | None = None) -> DataFrame:
    """Expand struct columns into one column per leaf, named ``parent<sep>child``.

    ``keep`` lists top-level columns passed through unchanged.
    """
    keep = keep or []
    cols: list[Column] = [F.col(c) for c in keep]
    for path in leaf_columns(StructType([f for f in df.schema.fields if f.name not in keep])):
        col = F.col(path[0])
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(sep.join(path)))
    return df.select(*cols)
