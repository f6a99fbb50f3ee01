"""Cut a corpus into shards of nearly equal bytes by ranges of a key.

A sample of keys, drawn in proportion to row sizes, gives splitters that cut the key order into
many small ranges. Ranges that turn out overfull are subdivided by splitters of their own. The exact
sizes are then summed and laid end to end, and shard boundaries fall where the running total passes
each shard's share. Where one key repeats a lot, the splitters cut through it by a hash of the row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import sets_apart, with_new
from tarmac.workspace import materialize

# Each row costs this many bytes besides its text.
ROW_BYTES = 16
# A range holds about this many bytes, or a quarter of a shard if that is less.
RANGE_BYTES = 64 << 20
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 32
# So many ranges are cut from a sample on the driver, and so many there may be after subdividing.
FIRST_RANGES = 4_096
MAX_RANGES = 1 << 20


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _range_of(df: DataFrame, splitters: np.ndarray) -> Column:
    """A column function of (key, spread): how many splitters are at or below the pair."""
    shared = df.sparkSession.sparkContext.broadcast(splitters)

    @F.arrow_udf("int")
    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for key, spread in columns:
            pairs = np.rec.fromarrays([key.to_numpy(zero_copy_only=False), spread.to_numpy(zero_copy_only=False)], names="key,spread")
            yield pa.array(np.searchsorted(shared.value, pairs, "right").astype(np.int32))

    return find


def _drawn(light: DataFrame, step: int) -> DataFrame:
    """Rows drawn in proportion to their sizes: one of s bytes is drawn s / ``step`` ``times``, the fraction by chance."""
    chance = F.pmod(F.xxhash64("_spread", F.lit("sample")), F.lit(step))
    return light.withColumn("times", F.floor((F.col("_size") + chance) / step).cast("int")).where("times > 0")


def _pairs(rows: DataFrame, *more: str) -> tuple[np.ndarray, ...]:
    """(key, spread) of ``rows``, and the columns ``more``, on the driver."""
    found = rows.select("_key", "_spread", *more).toArrow()
    key, spread, *others = (found.column(c).to_numpy() for c in found.column_names)
    return np.rec.fromarrays([key, spread], names="key,spread"), *others


def _splitters(light: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Sorted (key, spread) pairs that cut ``light`` into about ``ranges`` ranges of equal bytes.

    The driver sees a sample for the first ``FIRST_RANGES`` ranges only. A range of more than twice
    the wanted bytes is cut again where its own sample is sorted, each range in one task.
    """
    first = min(ranges, FIRST_RANGES)
    found, times = _pairs(_drawn(light, max(1, total // (first * SAMPLES_PER_RANGE))), "times")
    sample = np.repeat(found, times)
    sample.sort()
    splitters = np.unique(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])

    ranged = light.withColumn("range", _range_of(light, splitters)("_key", "_spread"))
    sizes = ranged.groupBy("range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    overfull = [r.range for r in sizes.where((F.col("bytes") > 2 * total // ranges) & (F.col("rows") > 1)).collect()]
    if not overfull:
        return splitters
    so_far = F.sum("times").over(Window.partitionBy("range").orderBy("_key", "_spread").rowsBetween(Window.unboundedPreceding, 0))
    own = _drawn(ranged.where(F.col("range").isin(overfull)), max(1, total // (ranges * SAMPLES_PER_RANGE))).withColumn("upto", so_far)
    passes = F.floor(F.col("upto") / SAMPLES_PER_RANGE) > F.floor((F.col("upto") - F.col("times")) / SAMPLES_PER_RANGE)
    (more,) = _pairs(own.where(passes))
    return np.unique(np.concatenate([splitters, more]))


@sets_apart
def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Rows are ordered by the whole-number column ``key``, nulls first; rows of one key by a hash
    of the whole row. Each shard is a stretch of that order, and shard sizes differ by
    about one row. Slots run from 0 without gaps. Columns of these names are replaced. An empty
    table gives an empty table; with few rows some shards may stay empty.
    """
    position = {
        "_key": F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))),
        "_spread": F.xxhash64(*docs.columns),
        "_size": F.col(size),
    }
    docs = with_new(docs, position)
    light = materialize(docs.select("_key", "_spread", "_size"))
    total, n = light.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if not n:
        return with_new(docs, {"shard": F.lit(0), "slot": F.lit(0).cast("long")}).drop(*position)
    ranges = min(max(shards * RANGES_PER_SHARD, total // RANGE_BYTES), MAX_RANGES)
    find = _range_of(docs, _splitters(light, total, ranges))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = light.withColumn("range", find("_key", "_spread")).groupBy("range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    starts = materialize(sums.select(
        F.col("range").alias("_range"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
    ))

    def placed(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy("_range").orderBy("_key", "_spread").rowsBetween(Window.unboundedPreceding, 0)
        # One row per range, and the number of ranges is set above: small enough to broadcast.
        rows = rows.withColumn("_range", find("_key", "_spread")).join(F.broadcast(starts), "_range")
        middle = F.col("_bytes_before") + F.sum("_size").over(inside) - F.col("_size") / 2
        shard = F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")
        return with_new(rows, {"shard": shard, "_row": F.col("_rows_before") + F.count("*").over(inside) - 1})

    first = materialize(placed(light).groupBy("shard").agg(F.min("_row").alias("_first")))
    out = placed(docs).join(F.broadcast(first), "shard")
    kept = [c for c in docs.columns if c.lower() not in {"shard", "slot", *position}]
    return out.select(*kept, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
