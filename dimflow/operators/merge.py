"""Merge a fact record and a dimension record into one enriched row.

The merged record has the join key first, then the other fact fields in
schema order, then the dimension fields the fact lacks.  On a shared name
the fact's definition (type) is kept and the dimension's value wins when a
dimension is present, even when that value is null; without a dimension the
fact's value stays.  Names compare case-sensitively, so names that differ
only in case, or a shared name with two types, are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.functions.avro_binary import Field


@dataclass(frozen=True)
class MergedField:
    position: int
    name: str
    type: str
    source: str  # 'fact' or 'dimension'


def merged_fields(fact: list[Field], dim: list[Field], key: str) -> list[MergedField]:
    """The enriched record's fields, or an error on clashing names."""
    fact_by_name = {f.name: f for f in fact}
    lowered: dict[str, str] = {}
    for f in [*fact, *dim]:
        seen = lowered.setdefault(f.name.lower(), f.name)
        if seen != f.name:
            raise ValueError(f"field names {seen!r} and {f.name!r} differ only in case")
    for f in dim:
        if f.name in fact_by_name and fact_by_name[f.name].type != f.type:
            raise ValueError(
                f"field {f.name!r} is {fact_by_name[f.name].type} in the fact "
                f"but {f.type} in the dimension"
            )
    if key not in fact_by_name:
        raise ValueError(f"the fact has no join key field {key!r}")
    ordered = [fact_by_name[key]] + [f for f in fact if f.name != key]
    out = [MergedField(i + 1, f.name, f.type, "fact") for i, f in enumerate(ordered)]
    for f in dim:
        if f.name not in fact_by_name:
            out.append(MergedField(len(out) + 1, f.name, f.type, "dimension"))
    return out


# A merge hook turns (fact struct, dimension struct or null) into output columns.
MergeFn = Callable[[Column, Column], list[Column]]


def default_merge(fact: list[Field], dim: list[Field], key: str) -> MergeFn:
    """The standard merge as a hook: see the module docstring."""
    fields = merged_fields(fact, dim, key)
    dim_names = {f.name for f in dim}
    types = {f.name: f for f in [*dim, *fact]}

    def merge(fact_row: Column, dim_row: Column) -> list[Column]:
        present = dim_row.isNotNull()
        cols = []
        for m in fields:
            spark_type = types[m.name].spark_type
            if m.source == "dimension":
                value = F.when(present, dim_row[m.name])
            elif m.name in dim_names:
                value = F.when(present, dim_row[m.name]).otherwise(fact_row[m.name])
            else:
                value = fact_row[m.name]
            cols.append(value.cast(spark_type).alias(m.name))
        return cols

    return merge
