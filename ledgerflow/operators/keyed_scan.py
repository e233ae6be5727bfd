"""Skew-safe running aggregates per key in an order (prefix scans).

A window partitioned by key puts every row of a key in one task, so one hot
key holding a third of the rows would hold up the whole job. Instead the
scan runs in two levels:

1. Rows are grouped into cells: a key's rows of one hour. A crowded hour is cut
   into several cells at some of its own rows, so a burst, or many rows with
   the same timestamp, are spread too. Each cell is summarised by a
   map-side-combined aggregate.
2. A window over the summaries (one row per cell) gives each cell the total
   of all earlier cells of its key.
3. A window partitioned by cell finishes the scan inside each cell, starting
   from that offset.

Only step 3 shuffles the full rows, and it spreads a hot key over as many
tasks as it has cells. The result is exactly that of a single window
partitioned by key.

Steps 1 and 3 both read the input, and Spark does not share the work
between the two branches (column pruning makes them differ), so by default
a batch input is first checkpointed to the session's checkpoint folder: the
upstream work (scans, JSON parsing, de-duplicating shuffles) runs once and
the lineage is cut for recovery. Callers whose input is cheap to recompute
but large to write (exploded tokens) pass ``materialize=False`` and
materialize something smaller upstream instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.records import materialized

HOUR_US = 3_600_000_000


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``sum`` of a numeric column, ``count`` of non-null
    values, or ``last`` non-null value in scan order."""

    out: str
    kind: str
    col: str


def time_bucket(ts: str, width_us: int = HOUR_US) -> Column:
    """Order-preserving bucket of a timestamp: whole multiples of width_us."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us))


def with_cells(df: DataFrame, keys: list[str], order: list[str], ts: str, width_us: int, cell_rows: int,
               broadcast_cuts: int = 100_000) -> DataFrame:
    """Add the cell of each row as ``_bucket`` (its slice of time) and ``_part`` (its place in that slice).

    About one row in ``cell_rows`` is a cut, chosen by a hash of its key and
    order, so every run chooses the same ones. A row's part is the number of
    cuts of its key and bucket up to the row itself. A crowded bucket thus falls
    into parts of ``cell_rows`` rows on average, wherever its rows lie.

    The cuts are counted first: up to ``broadcast_cuts`` of them are
    broadcast, more are joined as Spark sees fit.
    """
    rows = df.withColumn("_bucket", time_bucket(ts, width_us))
    place = F.struct(*order)
    cuts = materialized(rows.where(F.pmod(F.xxhash64(*keys, *order), F.lit(cell_rows)) == 0)
                        .select(*keys, "_bucket", place.alias("_cut")))
    crowded = cuts.groupBy(*keys, "_bucket").agg(F.collect_list("_cut").alias("_cuts"))
    if cuts.count() <= broadcast_cuts:
        crowded = F.broadcast(crowded)
    part = F.size(F.filter("_cuts", lambda cut: cut <= place))
    return (rows.join(crowded, [*keys, "_bucket"], "left")
            .withColumn("_part", F.when(F.col("_cuts").isNull(), 0).otherwise(part)).drop("_cuts"))


def keyed_prefix(df: DataFrame, key: list[str] | str, order: list[str], ts: str,
                 measures: list[Measure], inclusive: bool = True, descending: bool = False,
                 materialize: bool = True, bucket_width_us: int = HOUR_US,
                 cell_rows: int = 1_000_000) -> DataFrame:
    """Add running aggregates per key, over rows sorted by ``order``.

    ``order`` must be unique within a key and start with the timestamp
    ``ts``. With ``inclusive`` the current row counts; otherwise only the
    rows before it. With ``descending`` the scan runs from the last row back
    (a suffix scan). Keys must not be null. With ``materialize`` a batch
    input is checkpointed first when the session names a checkpoint folder
    (see the module notes); without one it is read twice.

    Cells are ``bucket_width_us`` wide; those with many more than ``cell_rows``
    rows are cut into several (see ``with_cells``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    src = materialized(df) if materialize else df
    b = with_cells(src, keys, order, ts, bucket_width_us, cell_rows)
    cell = ["_bucket", "_part"]

    def ordered(c: str) -> Column:
        return F.col(c).desc() if descending else F.col(c).asc()

    rank = F.struct(*[F.col(c) for c in order])
    cell_aggs = []
    for m in measures:
        c = F.col(m.col)
        if m.kind == "sum":
            cell_aggs.append(F.sum(c).alias(f"_cell_{m.out}"))
        elif m.kind == "count":
            cell_aggs.append(F.count(c).alias(f"_cell_{m.out}"))
        elif m.kind == "last":
            pick = F.min_by if descending else F.max_by
            cell_aggs.append(pick(c, F.when(c.isNotNull(), rank)).alias(f"_cell_{m.out}"))
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    cells = b.groupBy(*keys, *cell).agg(*cell_aggs)

    before = Window.partitionBy(*keys).orderBy(*[ordered(c) for c in cell]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.col(c) for c in [*keys, *cell]]
    for m in measures:
        total = F.col(f"_cell_{m.out}")
        if m.kind == "last":
            offsets.append(F.last(total, ignorenulls=True).over(before).alias(f"_off_{m.out}"))
        else:
            offsets.append(F.sum(total).over(before).alias(f"_off_{m.out}"))
    joined = b.join(cells.select(*offsets), on=[*keys, *cell], how="inner")

    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, *cell).orderBy(*[ordered(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, end)
    out = joined
    for m in measures:
        c, off = F.col(m.col), F.col(f"_off_{m.out}")
        if m.kind == "sum":
            val = F.coalesce(off, F.lit(0)) + F.coalesce(F.sum(c).over(within), F.lit(0))
        elif m.kind == "count":
            val = F.coalesce(off, F.lit(0)) + F.count(c).over(within)
        else:
            val = F.coalesce(F.last(c, ignorenulls=True).over(within), off)
        out = out.withColumn(m.out, val)
    return out.drop(*cell, *[f"_off_{m.out}" for m in measures])
