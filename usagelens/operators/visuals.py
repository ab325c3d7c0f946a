"""Charts described as data: any grouping, measures and limit over a dataset.

All charts of one dataset share a single pass over its rows, which reduces them to one row for
each combination of the columns that some chart groups by or counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.session import scratch_folder


@dataclass(frozen=True)
class Measure:
    """``aggregate`` is ``sum``, ``average``, ``max`` or ``distinct``."""

    aggregate: str
    column: str


@dataclass(frozen=True)
class Visual:
    """One chart. Without groups it is a headline of one row; ``limit`` keeps the leading groups."""

    name: str
    groups: tuple[str, ...]
    measures: tuple[Measure, ...]
    limit: int | None = None


def _partial(measure: Measure) -> dict[str, Column]:
    """What the shared pass keeps of a measure, by column name."""
    column = F.col(measure.column)
    parts = {"sum": {"sum": F.sum}, "average": {"sum": F.sum, "count": F.count}, "max": {"max": F.max},
             "distinct": {}}
    if measure.aggregate not in parts:
        raise ValueError(f"unknown aggregate: {measure.aggregate}")
    return {f"_{name}_{measure.column}": make(column) for name, make in parts[measure.aggregate].items()}


def _result(measure: Measure) -> Column:
    name = measure.column
    if measure.aggregate == "average":
        return F.sum(f"_sum_{name}").cast("double") / F.nullif(F.sum(f"_count_{name}"), F.lit(0))
    return {"sum": lambda: F.sum(f"_sum_{name}"), "max": lambda: F.max(f"_max_{name}"),
            "distinct": lambda: F.count_distinct(name)}[measure.aggregate]()


def _long(rollup: DataFrame, visual: Visual) -> DataFrame:
    results = [_result(measure).alias(f"_value_{i}") for i, measure in enumerate(visual.measures)]
    made = rollup.groupBy(*visual.groups).agg(*results)
    if visual.limit is not None:
        made = made.orderBy(F.col("_value_0").desc_nulls_last(),
                            *[F.col(group).asc_nulls_last() for group in visual.groups]).limit(visual.limit)
    groups = F.array(*[F.col(group).cast("string") for group in visual.groups]).cast("array<string>")
    rows = F.explode(F.array(*[
        F.struct(F.lit(measure.column).alias("column_name"), F.lit(measure.aggregate).alias("aggregate"),
                 F.col(f"_value_{i}").cast("double").alias("value")) for i, measure in enumerate(visual.measures)]))
    return (made.select(F.lit(visual.name).alias("visual"), groups.alias("group_values"), rows.alias("row"))
            .select("visual", "group_values", "row.*"))


def compute_visuals(dataset: DataFrame, visuals: Sequence[Visual]) -> DataFrame:
    """``visual, group_values, column_name, aggregate, value``: a row for each group and measure.

    NULL is a group of its own. Aggregates skip NULLs; with nothing left they are NULL and a
    distinct count is 0. A limit ranks groups by the first measure, highest first and NULLs last,
    with ties by group value. There is no group for the rest.
    """
    measures = [measure for visual in visuals for measure in visual.measures]
    grain = {group for visual in visuals for group in visual.groups}
    grain |= {measure.column for measure in measures if measure.aggregate == "distinct"}
    partials = {name: column for measure in measures for name, column in _partial(measure).items()}
    kept = [column.alias(name) for name, column in sorted(partials.items())]
    rollup = dataset.groupBy(*sorted(grain)).agg(*kept) if kept else dataset.select(*sorted(grain)).distinct()
    folder = scratch_folder(dataset.sparkSession, "visuals")
    rollup.write.parquet(folder)
    stored = dataset.sparkSession.read.schema(rollup.schema).parquet(folder)
    return reduce(DataFrame.unionByName, [_long(stored, visual) for visual in visuals])
