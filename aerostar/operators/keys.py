"""Surrogate keys: dense numbers 1..n in a given order.

Three ways, by table size and order:

* ``number_small`` numbers a dimension after it has been reduced to one row
  per code, so the single ordered window runs over a bounded table.
* ``number_large`` numbers a fact of any size without a global window: the
  rows are range-partitioned on the order (with a spreading tie-break, so a
  run of identical copies does not land in one task), sorted within each
  partition and written to the shared checkpoint folder. Each partition's
  row count is then a tiny table whose running sum gives the partition's
  offset, and the key is offset + position in the partition. A shuffle keeps
  track of a block for every pair of map task and range, so a table that needs
  very many ranges is first stored by the column that leads the order, and each
  of that column's values is numbered in a shuffle of its own.
* ``number_by_position`` numbers a fact whose order is a column of few values,
  then a position. Rows are counted by blocks of positions, which reads those
  two columns only; the counts tell where each block's numbers begin, so the
  rows are dealt out and numbered in one shuffle and need not be stored first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.config import range_partitions, scratch_folder, staged
from aerostar.operators.joins import lookup_join

# More ranges than this are not dealt out in one shuffle.
MAX_RANGES = 10_000
# Positions are counted in blocks of two to this power.
BLOCK_BITS = 18
# A block with more rows than this holds masses of copies, which must be spread over tasks.
MAX_BLOCK_ROWS = 2_000_000
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def number_small(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1.. over a small, already reduced table in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _number_by_value(df: DataFrame, order: list[str], name: str, partitions: int, leading: str) -> DataFrame:
    """Number the rows of each value of the leading column, after those of all smaller ones."""
    folder = scratch_folder(df.sparkSession, "rows-by-value")
    df.write.partitionBy(leading).parquet(folder)
    stored = df.sparkSession.read.schema(df.schema).parquet(folder)
    counts = stored.groupBy(leading).agg(F.count(F.lit(1)).alias("rows")).orderBy(leading).collect()
    if not counts:
        return number_large(stored, order, name, 1)
    total, before, numbered = sum(row["rows"] for row in counts), 0, []
    for value, rows in counts:
        part = number_large(stored.where(F.col(leading) == F.lit(value)), order, name, -(-partitions * rows // total))
        numbered.append(part.withColumn(name, F.col(name) + F.lit(before)))
        before += rows
    return reduce(DataFrame.unionByName, numbered)


def number_large(
    df: DataFrame,
    order: list[str],
    name: str,
    partitions: int | None = None,
    leading: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n (bigint) in ``order``, scaling with the data.

    ``order`` must be a total order up to rows that are identical copies; which
    copy gets which of its consecutive numbers does not matter. ``leading``
    names the first column of the order if that has few values and no nulls, such as the month.
    """
    n = partitions or range_partitions(df)
    if leading and n > MAX_RANGES:
        return _number_by_value(df, order, name, n, leading)
    tie = "_number_tie"
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *[F.col(c) for c in order], F.col(tie))
        .sortWithinPartitions(*order, tie)
        .withColumn("_number_pos", F.monotonically_increasing_id())
        .drop(tie)
    )
    # Written to shared storage: partitions and positions are fixed from here on,
    # so the count pass and the numbering pass see the same rows in the same place.
    stored = staged(ranged, "numbered")
    part = F.shiftright("_number_pos", _POSITION_BITS).alias("_number_part")
    counts = stored.groupBy(part).agg(F.count(F.lit(1)).alias("_number_rows"))
    before = Window.orderBy("_number_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_number_part", F.coalesce(F.sum("_number_rows").over(before), F.lit(0)).alias("_number_offset")
    )
    # One row per partition: a bounded broadcast.
    keyed = stored.join(
        F.broadcast(offsets), F.shiftright("_number_pos", _POSITION_BITS) == F.col("_number_part")
    )
    within = F.col("_number_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return keyed.withColumn(name, (F.col("_number_offset") + within + 1).cast("long")).drop(
        "_number_pos", "_number_part", "_number_offset"
    )


def number_by_position(df: DataFrame, leading: str, position: str, name: str) -> DataFrame:
    """Add ``name`` = 1..n (bigint) in the order of ``leading``, then ``position``; neither may be null.

    ``position`` is a whole number. Rows equal in both must be identical copies.
    """
    n = range_partitions(df)
    rows = df.withColumn("_number_block", F.shiftright(position, BLOCK_BITS))
    block = [leading, "_number_block"]
    blocks = staged(rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_number_rows")), "number-blocks")
    total, largest = blocks.agg(F.sum("_number_rows"), F.max("_number_rows")).first()
    if n > MAX_RANGES or (largest or 0) > MAX_BLOCK_ROWS:
        return number_large(df, [leading, position], name, leading=leading)
    # Neighbouring blocks make a range; its numbers begin where those of its first block do.
    earlier = F.sum("_number_rows").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.select(*block, F.coalesce(earlier, F.lit(0)).alias("_number_offset")).withColumn(
        "_number_range", F.floor(F.col("_number_offset") * n / F.lit(total or 1)).cast("int"))
    placed = placed.withColumn("_number_offset", F.min("_number_offset").over(Window.partitionBy("_number_range")))
    ranged = lookup_join(rows, placed, block).repartitionById(n, F.col("_number_range")).sortWithinPartitions(leading, position)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return ranged.withColumn(name, F.col("_number_offset") + within + 1).select(*df.columns, name)
