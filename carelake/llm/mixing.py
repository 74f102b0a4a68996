"""Interleave documents of several sources so that every stretch keeps target weights.

Each source's documents form blocks. As in Pfair scheduling, a source's i-th block is
released when its target share reaches i - 1 blocks and due before it reaches i + 1; at
every slot the released block that is due first goes. So no source is ever a whole block
ahead of or behind its share. Shares are exact fractions, and the order is worked out and
stored stretch by stretch; what is still due carries over from one to the next.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import new_work_dir

#: Blocks whose slots are stored at a time.
_STRETCH = 1 << 20
_BUCKETS_LOG2 = 12


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = 16,
    flatten: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_position`` to all documents; read them by position.

    ``weights`` has ``source`` and ``weight``; a source without one, or all if it is
    omitted, gets its number of documents to the power ``flatten``. Within a source the
    order is pseudo-random. When a source has run out, its slots stay empty and the others
    go on in their proportions: every document is kept. Sources with a weight of 0 follow
    after all others. NULL and empty sources are one.
    All input columns are returned; columns with the two names are replaced.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    rank_hash = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = documents.drop("mix_slot", "mix_position").select(F.struct("*").alias("_row"))
    keys = documents.select(source.alias("_source"), rank_hash.alias("_hash"))
    bucket = F.shiftrightunsigned("_hash", 64 - _BUCKETS_LOG2).cast("int")

    # Rows before each bucket of a source: with them, ranks need no pass over a whole source.
    counts = keys.groupBy("_source", bucket.alias("_bucket")).agg(F.count("*").alias("rows")).checkpoint()
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = F.sequence(F.floor(F.col("_before") / block_rows), F.floor((F.col("_before") + F.col("rows") - 1) / block_rows))
    offsets = (
        counts.withColumn("_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .select("_source", "_bucket", "_before", F.explode(blocks).alias("_block"))
        .join(_slots(counts, weights, block_rows, flatten), ["_source", "_block"])
        .groupBy("_source", "_bucket", "_before")
        .agg(F.array_sort(F.collect_list(F.struct("_block", "_slot"))).alias("_blocks"))
    )

    field = F.col("_row").getField
    rows = (
        rows.withColumn("_source", F.coalesce(field(source_col).cast("string"), F.lit("")))
        .withColumn("_hash", F.xxhash64(F.lit(seed), field(id_col)))
        .withColumn("_bucket", bucket)
    )
    in_bucket = Window.partitionBy("_source", "_bucket").orderBy("_hash", field(id_col))
    block = F.floor(F.col("_rank") / block_rows) - F.floor(F.col("_before") / block_rows)
    return (
        rows.withColumn("_number", F.row_number().over(in_bucket))
        .join(offsets, ["_source", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_number") - 1)
        .withColumn("mix_slot", F.get("_blocks", block.cast("int"))["_slot"])
        .select("_row.*", "mix_slot", (F.col("mix_slot") * block_rows + F.col("_rank") % block_rows).alias("mix_position"))
    )


def _slots(counts: DataFrame, weights: DataFrame | None, block_rows: int, flatten: float) -> DataFrame:
    """The slot of every block of every source."""
    spark = counts.sparkSession
    sources = counts.groupBy("_source").agg(
        F.ceil(F.sum("rows") / block_rows).alias("blocks"), F.pow(F.sum("rows"), F.lit(flatten)).alias("weight"))
    if weights is not None:
        given = weights.groupBy(F.coalesce("source", F.lit("")).alias("_source")).agg(F.max("weight").alias("given"))
        sources = sources.join(given, "_source", "left").withColumn("weight", F.coalesce("given", "weight"))
    # The order depends on all sources at once; a name and two numbers of each are read here.
    sources = sources.select("_source", "blocks", F.col("weight").cast("double")).orderBy("_source").toArrow()
    names = sources["_source"].combine_chunks()
    order = earliest_due_first(sources["weight"].to_pylist(), sources["blocks"].to_pylist())

    path = f"{new_work_dir(spark, 'mixture')}/slots"
    schema = "_source string, _block bigint, _slot bigint"
    more = True
    while more:
        stretch = list(islice(order, _STRETCH))
        more = len(stretch) == _STRETCH
        turns, blocks, slots = (pa.array([row[i] for row in stretch], pa.int64()) for i in range(3))
        table = pa.table({"_source": names.take(turns), "_block": blocks, "_slot": slots})
        spark.createDataFrame(table).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def earliest_due_first(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """Source, block and slot of all blocks, in the order of their slots."""
    exact = [Fraction(repr(weight)) if 0 < weight < math.inf else Fraction(0) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact))
    parts = [int(weight * scale) for weight in exact]
    slot = 0
    for parts in (parts, [int(not part) for part in parts]):  # sources without a weight come last
        total, start = sum(parts), slot
        released = [(0, -(-total // part), i, 0) for i, part in enumerate(parts) if part and blocks[i]]
        ready: list[tuple[int, int, int]] = []
        heapq.heapify(released)
        while released or ready:
            if not ready:  # only sources that have run out had a share here
                slot = max(slot, start + released[0][0])
            while released and start + released[0][0] <= slot:
                _, due, i, block = heapq.heappop(released)
                heapq.heappush(ready, (due, i, block))
            _, i, block = heapq.heappop(ready)
            yield i, block, slot
            slot += 1
            if block + 1 < blocks[i]:
                following = (block + 1) * total
                heapq.heappush(released, (following // parts[i], -(-(following + total) // parts[i]), i, block + 1))
