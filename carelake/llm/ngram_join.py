"""Link documents whose sets of word n-grams are nearly equal (Jaccard similarity).

Two sets with similarity t share a token among the first (1 - t) * n + 1 of each, in any
order that both follow. The join uses several such orders at once: every order puts rare
tokens first and breaks ties in its own way. A pair found through the first order must
also share prefix tokens in each of the others before its sets are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.membership import key_filter, may_hold
from carelake.llm.words import NON_BLANK, distinct_per_text, mix, shingles, text_blocks, word_hashes
from carelake.operators.components import connected_components
from carelake.session import new_work_dir

#: Counters of the token frequency sketch: 4 MB of counts from each task, whatever the corpus.
COUNTERS = 1 << 21
_CHUNK = 1 << 14
#: About so many documents share one part of a frequent token's list.
_PART_ROWS = 4096
#: What each order after the first mixes into the tokens before it compares them.
_TIE_BREAKS = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))


def ngram_components(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents by chains of near-duplicate links.

    Two documents link when ``100 * shared >= percent * all`` over their distinct word
    n-grams. Words are runs of anything but white space, with A-Z lower-cased; a text with
    fewer than ``length`` words is one n-gram, and a text without words (or NULL) links
    with nothing. Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A row without an id keeps its
    links; its component is NULL if no member has an id. Other columns are ignored.

    Equal sets collapse to one node before any comparison, and members of a found group
    are not compared with one another again, so large groups of copies cost little.
    N-grams are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "ngram-join")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    sets = _stored(_describe_sets(texts, length), f"{folder}/sets")
    rarity = spark.sparkContext.broadcast(_rarity(sets.where("chunk is not null")))
    sets = sets.where("chunk is null").select("id", "node", "n_shingles")

    postings = _stored(_shared_postings(texts, length, percent, rarity), f"{folder}/postings")
    compare = partial(_verified, texts, postings, length=length, percent=percent, rarity=rarity)

    found = compare(_hub_pairs(postings, percent).checkpoint())
    groups = connected_components(found, "a", "b").checkpoint()
    rest = compare(_pairs_between_groups(postings, groups, percent).checkpoint()).checkpoint()
    if not rest.isEmpty():
        groups = connected_components(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest), "a", "b")

    members = sets.groupBy("node").agg(F.min("id").alias("first_id"))
    linked = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("node", "component_id")
    return (
        sets.where("node is not null").join(named, "node")
        .select(F.col("id").alias(id_col), "n_shingles", "component_id")
        .union(sets.where("node is null").select("id", "n_shingles", F.col("id").alias("component_id")))
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sets_of(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: the rows with words, their sets' own hashes, tokens and bounds.

    A set's tokens are its distinct n-gram hashes in order; equal sets have equal hashes.
    """
    for first, data, offsets in text_blocks(column):
        tokens, bounds = distinct_per_text(*shingles(*word_hashes(data, offsets, NON_BLANK), length))
        sizes = np.diff(bounds)
        rows = np.flatnonzero(sizes)
        if len(rows):
            nodes = mix(np.add.reduceat(mix(tokens), bounds[rows]) + sizes[rows].astype(np.uint64)).view(np.int64)
            yield first + rows, nodes, tokens, np.append(bounds[rows], bounds[-1])


def _describe_sets(texts: DataFrame, length: int) -> DataFrame:
    """Each document's set hash and size, then each task's token counts as sketch chunks."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        id_type = pa.null()
        for batch in batches:
            id_type = batch["id"].type
            nodes, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for rows, hashes, tokens, bounds in _sets_of(batch["text"], length):
                nodes[rows], sizes[rows] = hashes, np.diff(bounds)
                np.add.at(counts, _counter(tokens), np.uint32(1))
            yield pa.record_batch({
                "id": batch["id"], "node": pa.array(nodes, mask=sizes == 0), "n_shingles": sizes,
                "chunk": pa.nulls(len(batch), pa.int32()), "counts": pa.nulls(len(batch), pa.binary()),
            })
        if counts.any():
            chunks = [np.minimum(counts[i:i + _CHUNK], 65535).astype(np.uint16).tobytes() for i in range(0, COUNTERS, _CHUNK)]
            empty = pa.nulls(len(chunks), pa.int64())
            yield pa.record_batch({
                "id": pa.nulls(len(chunks), id_type), "node": empty, "n_shingles": empty,
                "chunk": pa.array(range(len(chunks)), pa.int32()), "counts": pa.array(chunks, pa.binary()),
            })

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {kind}, node bigint, n_shingles bigint, chunk int, counts binary")


def _counter(tokens: np.ndarray) -> np.ndarray:
    return tokens >> np.uint64(64 - COUNTERS.bit_length() + 1)


def _rarity(chunks: DataFrame) -> np.ndarray:
    """A class for each counter: 0 for the usual load, else 1 + log2 of the documents beyond it.

    Tasks add the chunks up one by one; the driver receives ``COUNTERS`` sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint16)
                sums[chunk] = sums[chunk] + counts if chunk in sums else counts.astype(np.uint64)
        yield pa.record_batch({
            "chunk": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary()),
        })

    totals = np.zeros(COUNTERS, np.uint64)
    summed = chunks.select("chunk", "counts").repartition(COUNTERS // _CHUNK, "chunk")
    for row in summed.mapInArrow(add, "chunk int, counts binary").collect():
        totals[row["chunk"] * _CHUNK:(row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["counts"], np.uint64)
    usual, high = np.quantile(totals, [0.5, 0.84])
    beyond = totals - usual - 2 * max(1.0, high - usual)
    return np.where(beyond > 0, 1 + np.log2(np.maximum(beyond, 1)), 0).astype(np.uint8)


def _prefix_size(n, percent: int):
    return n - -(-percent * n // 100) + 1


def _shared_postings(texts: DataFrame, length: int, percent: int, rarity) -> DataFrame:
    """Prefix tokens that several sets share, each with its set and a hub to compare it with.

    The hub of a token is the set in which the fewest rarer tokens stand before it: the
    least changed member of a group of near copies. A frequent token's list is cut into
    parts, each with a hub of its own.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = rarity.value, set()
        for batch in batches:
            for _, nodes, tokens, bounds in _sets_of(batch["text"], length):
                # Sort by text, then rarity; the tokens' own order breaks ties.
                text, sizes = np.repeat(np.arange(len(nodes)), np.diff(bounds)), np.diff(bounds)
                rarities = classes[_counter(tokens)].astype(np.int64)
                order = np.argsort(text << 8 | rarities, kind="stable")
                place = np.arange(len(tokens)) - bounds[text]
                new = np.array([not (node in seen or seen.add(node)) for node in nodes.tolist()])
                kept = (new * _prefix_size(sizes, percent))[text] > place
                text, place, order = text[kept], place[kept], order[kept]
                parts = np.left_shift(1, np.maximum(rarities[order] - 1, 0)) // _PART_ROWS
                yield pa.record_batch({
                    "token": tokens[order].view(np.int64),
                    "part": np.where(parts > 1, nodes[text] & (parts - 1), -1).astype(np.int32),
                    "node": nodes[text], "size": sizes[text].astype(np.int32), "place": place.astype(np.int32),
                })

    listed = texts.select("text").mapInArrow(emit, "token bigint, part int, node bigint, size int, place int")
    same = Window.partitionBy("token", "part")
    return (
        listed.withColumn("sets", F.count("*").over(same))
        .withColumn("hub", F.min(F.struct("place", "node", "size")).over(same))
        .where("sets > 1 or part >= 0")
        .drop("sets")
    )


def _can_link(a: str, b: str, percent: int) -> str:
    """Whether two sets may link if this is the first token that they share in the order."""
    return (
        f"{percent} * greatest({a}.size, {b}.size) <= 100 * least({a}.size, {b}.size) and "
        f"{100 + percent} * least({a}.size - {a}.place, {b}.size - {b}.place) >= {percent} * ({a}.size + {b}.size)"
    )


def _hub_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with its tokens' hubs, and of hubs of a token's parts with the first."""
    members = postings.select(F.struct("place", "node", "size").alias("x"), F.col("hub").alias("y"))
    hubs = postings.where("part >= 0").select("token", "hub").distinct()
    first = hubs.groupBy("token").agg(F.min("hub").alias("y"))
    between = hubs.join(first, "token").select(F.col("hub").alias("x"), "y")
    return (
        members.union(between).where("x.node != y.node").where(_can_link("x", "y", percent))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def _pairs_between_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All remaining pairs that share a prefix token and are not yet in one group.

    At most one set of such a pair is in the group that the token's list is fullest of,
    so only the others are joined with the whole list.
    """
    grouped = (
        postings.select("token", "node", "size", "place").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    mixed = (
        grouped.groupBy("token", "component").agg(F.count("*").alias("sets"))
        .groupBy("token").agg(F.max_by("component", "sets").alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").drop("groups")
    )
    grouped = grouped.join(mixed, "token")
    return (
        grouped.where("component != main").alias("x").join(grouped.alias("y"), "token")
        .where("x.component != y.component and (y.component = y.main or x.node < y.node)")
        .where(_can_link("x", "y", percent))
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def _token_sets(texts: DataFrame, nodes: DataFrame, length: int, percent: int, rarity) -> DataFrame:
    """Whole sets of the given nodes, with their prefixes in the further orders."""
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(nodes, "node"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen = rarity.value, set()
        for batch in batches:
            for _, nodes, tokens, bounds in _sets_of(batch["text"], length):
                found: dict[int, list[np.ndarray]] = {}
                for i in np.flatnonzero(may_hold(wanted.value, nodes)):
                    if (node := int(nodes[i])) not in seen:
                        seen.add(node)
                        own = tokens[bounds[i]:bounds[i + 1]]
                        rare, kept = classes[_counter(own)], _prefix_size(len(own), percent)
                        found[node] = [own] + [
                            own[np.lexsort((mix(own ^ salt), rare))[:kept]] for salt in _TIE_BREAKS]
                if found:
                    columns = {"node": pa.array(found, pa.int64())}
                    for i, name in enumerate(("tokens", "second", "third")):
                        lists = [x[i] for x in found.values()]
                        ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
                        columns[name] = pa.ListArray.from_arrays(ends, np.concatenate(lists).view(np.int64))
                    yield pa.record_batch(columns)

    sets = texts.select("text").mapInArrow(
        emit, "node bigint, tokens array<bigint>, second array<bigint>, third array<bigint>")
    return sets.dropDuplicates(["node"])


def _verified(
    texts: DataFrame, postings: DataFrame, pairs: DataFrame, length: int, percent: int, rarity
) -> DataFrame:
    """Pairs that share enough prefix tokens in every order and whose sets are as similar as asked.

    Similar sets lack few of each other's tokens, so most of a prefix must be common to
    both. That is checked on the prefixes alone; only the few pairs left need whole sets.
    """
    prefixes = postings.groupBy("node").agg(F.first("size").alias("size"), F.collect_list("token").alias("tokens"))
    shared = f"ceil({percent} * (x.size + y.size) / {100 + percent})"
    common = [f"{s}.size - ceil({percent} * {s}.size / 100) + 1 - ({s}.size - {shared})" for s in "xy"]
    pairs = (
        _with_sets(pairs, prefixes, "size", "tokens")
        .where(f"size(array_intersect(x.tokens, y.tokens)) >= greatest(1, least({', '.join(common)}))")
        .select("a", "b").checkpoint()
    )
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    return (
        _with_sets(pairs, _token_sets(texts, nodes, length, percent, rarity), "tokens", "second", "third")
        .where("arrays_overlap(x.second, y.second) and arrays_overlap(x.third, y.third)")
        .withColumn("shared", F.expr("size(array_intersect(x.tokens, y.tokens))"))
        .where(f"100 * shared >= {percent} * (size(x.tokens) + size(y.tokens) - shared)")
        .select("a", "b")
    )


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.struct(*columns).alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.struct(*columns).alias("y")), "b")
    )
