"""Window functions over groups too large for one task.

A standard window sends a whole group to one task, and a single account or session can hold a large share of all
events. These operators split each group into slices along its sort order (usually one per hour), evaluate the
window on each slice in parallel, and combine the slices using only their boundary rows or per-slice aggregates.

`slice_by` must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's `carry` columns, or null for a group's first row.

    The sort order is ascending with nulls last, and must have no ties within a group.
    """
    ascending = [F.asc_nulls_last(column) for column in order]
    return _with_adjacent_row(
        rows, keys, ascending, slice_by, "previous", F.lag(F.struct(*carry)).over
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add `next`: like `with_previous`, but for the following row."""
    descending = [F.desc_nulls_first(column) for column in order]
    return _with_adjacent_row(
        rows, keys, descending, slice_by, "next", F.lag(F.struct(*carry)).over
    )


def with_next_timestamp(
    rows: DataFrame, keys: Sequence[str], ts_col: str, slice_by: Column
) -> DataFrame:
    """Add `next_instant`: the group's earliest `ts_col` value strictly after the current row's. Ties are allowed."""

    def get_next_timestamp(window: WindowSpec) -> Column:
        return F.min(ts_col).over(window.rangeBetween(Window.unboundedPreceding, -1))

    return _with_adjacent_row(
        rows,
        keys,
        [-F.unix_micros(ts_col)],
        slice_by,
        "next_instant",
        get_next_timestamp,
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    slice_by: Column,
    output_col: str,
    get_adjacent: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Look up each row's adjacent row within its slice, falling back to the boundary rows of the group's slices."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)

    annotated = rows.withColumn("_slice", slice_by).withColumns(
        {
            "_inside": get_adjacent(slice_window),
            "_is_last": F.lead(F.lit(1)).over(slice_window).isNull(),
        }
    )
    is_first = F.col("_inside").isNull()
    within_slice = annotated.filter(~is_first).select(
        *rows.columns, F.col("_inside").alias(output_col)
    )
    across_slices = (
        annotated.filter(is_first | F.col("_is_last"))
        .withColumn(output_col, get_adjacent(group_window))
        .filter(is_first)
        .select(*rows.columns, output_col)
    )
    return within_slice.unionByName(across_slices)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    *,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima from the start of each group through the current row, including ties."""
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}

    sliced = rows.withColumn("_slice", slice_by)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()])
        .select(
            *keys,
            "_slice",
            *[
                agg_fn(name).over(preceding_slices).alias(f"_before_{name}")
                for name, (agg_fn, _) in aggs.items()
            ],
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local_aggs = sliced.withColumns(
        {
            name: agg_fn(value).over(slice_window)
            for name, (agg_fn, value) in aggs.items()
        }
    )
    return skew_join(
        local_aggs, prefix_aggs, [*keys, "_slice"], nulls_match=True
    ).select(
        *rows.columns,
        *[
            (F.zeroifnull(name) + F.zeroifnull(f"_before_{name}")).alias(name)
            for name in sums
        ],
        *[F.greatest(name, f"_before_{name}").alias(name) for name in maxima],
    )
