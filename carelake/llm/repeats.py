"""Remove passages that already stand in an earlier document, byte by byte.

A string of ``length`` bytes is a repeat if it also starts in a document with a smaller
id. Every such string names the 24 bytes in it with the smallest hash as its anchor, so
equal strings have equal anchors wherever they stand. Strings are gathered by anchor, and
each gathered block gets a Burrows-Wheeler transform. Extending all its suffix intervals
backwards, one byte at a time, yields the common prefixes by increasing length; the
extension stops at ``length``, and what still hangs together then is a set of repeats.

Two things keep a very common passage from landing in one task. A scan that has met a
passage under a smaller id marks it as a repeat on the spot and does not send it on. And
strings around a common anchor are gathered by nearly all their bytes instead. Where all
passages around an anchor are equal, their ids decide and the bytes stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.membership import key_filter, may_hold
from carelake.llm.words import prefix_hashes, span_hashes, text_blocks, window_minima
from carelake.session import new_work_dir

#: Long enough that texts seldom share an anchor without sharing more.
_ANCHOR = 24
_BLOCK_BYTES = 1 << 19
_PLACE_BITS = np.uint64(22)
_LAST_ID = (1 << 63) - 1
#: Strings around a common anchor are gathered by all but this many of their bytes.
_FREE_BYTES = 2


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   common_rows: int = 4096) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts under a smaller id.

    Strings are judged on the input, and none crosses from one document to the next. NULL
    texts are empty. A NULL id counts as larger than all others; rows with the same id are
    not compared with one another. Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining UTF-8 bytes, which may
    begin or end inside a character), one row per input row. Other columns are ignored.

    An anchor is common if more than ``common_rows`` passages and more than one in 2**17
    of all shared ones have it; the second condition bounds the list that executors get.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeats")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    shared = (
        _anchors(texts, length).groupBy("anchor")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("passages"),
             (F.min("content") != F.max("content")).alias("varied"))
        .where("first < last").select("anchor", "passages", "varied")
    )
    shared.write.parquet(f"{folder}/anchors")
    shared = spark.read.parquet(f"{folder}/anchors")
    wanted = spark.sparkContext.broadcast(key_filter(shared, "anchor"))
    varied = spark.sparkContext.broadcast(key_filter(shared.where("varied"), "anchor"))
    total = shared.agg(F.sum("passages")).first()[0] or 0
    often = shared.where(F.col("varied") & (F.col("passages") > max(common_rows, total >> 17))).select("anchor").toArrow()
    common = spark.sparkContext.broadcast(np.sort(often["anchor"].to_numpy().view(np.uint64)))

    spans = (
        _passages(texts, length, wanted, varied, common)
        .repartition("key").sortWithinPartitions("key", "id")
        .mapInArrow(_repeated_spans(length), "row bigint, spans binary")
        .groupBy("row").agg(F.collect_list("spans").alias("spans"))
    )
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    # Documents without repeats, most of them, stay where they are.
    touched = spark.sparkContext.broadcast(key_filter(spans, "row"))

    def row_keys(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, column in columns:
            keys = np.concatenate([_row_keys(ids, first, prefix_hashes(data), offsets)
                                   for first, data, offsets in text_blocks(column)] or [np.zeros(0, np.int64)])
            yield pa.array(keys, mask=~may_hold(touched.value, keys))

    keyed = texts.withColumn("row", F.arrow_udf(row_keys, "bigint")("id", "text"))
    raw = F.coalesce("text", F.lit("")).cast("binary")
    whole = keyed.where("row is null").select(
        F.col("id"), F.octet_length(raw).cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"), raw.alias("kept"))
    cut = (
        keyed.where("row is not null").join(spans, "row", "left").select("id", "text", "spans")
        .mapInArrow(_cut, whole.schema)
    )
    return whole.union(cut).withColumnRenamed("id", id_col)


def _row_keys(ids: pa.Array, first: int, sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each row's id and text."""
    numbers = ids.slice(first, len(offsets) - 1).fill_null(_LAST_ID).to_numpy(zero_copy_only=False)
    texts = span_hashes(sums, offsets[:-1], offsets[1:])
    return ((texts ^ numbers.astype(np.uint64)) * np.uint64(0x9FB21C651E98DF25)).view(np.int64)


def _anchor_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The first place of the smallest hash among every ``width`` consecutive ones."""
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    step = 1 << 21
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(hashes) - width + 1, step):
        piece = hashes[start:start + step + width - 1]
        # The low bits hold the place, so the minimum also tells where it is.
        best = window_minima((piece & ~low) | np.arange(len(piece), dtype=np.uint64), width)
        found.append((best & low).astype(np.int64) + start)
    return np.concatenate(found)


def _gathered(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts with one anchor: anchor hash and place, text, first start, count."""
    size = np.diff(offsets)
    total = len(sums) - 1
    if total < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64))
    places = np.arange(total - _ANCHOR + 1)
    hashes = span_hashes(sums, places, places + _ANCHOR)
    anchor = _anchor_places(hashes, length - _ANCHOR + 1)
    text = np.repeat(np.arange(len(size)), size)[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    count = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[np.flatnonzero(new)]]
    return hashes[anchor[first]], anchor[first], text[first], first, count


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].fill_null(_LAST_ID).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch["text"]):
                sums = prefix_hashes(data)
                anchor, _, text, start, count = _gathered(sums, offsets, length)
                content = span_hashes(sums, start, start + count + length - 1) >> np.uint64(16)  # 48 bits tell two apart
                yield pa.record_batch({
                    "anchor": anchor.view(np.int64), "id": ids[first + text], "content": content.view(np.int64)})

    return texts.mapInArrow(emit, "anchor bigint, id bigint, content bigint")


def _parted(sums: np.ndarray, runs: tuple[np.ndarray, ...], length: int) -> tuple[np.ndarray, ...]:
    """Divide runs around common anchors; each part's strings share all but ``_FREE_BYTES`` bytes, its new key."""
    _, place, text, first, count = runs
    step = _FREE_BYTES + 1
    farthest = (place - first) // step
    parts = farthest - (place - first - count + 1) // step + 1
    run = np.repeat(np.arange(len(first)), parts)
    part = farthest[run] - (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    core = place[run] - part * step  # the last start of the part, if the run goes that far
    start = np.maximum(first[run], core - _FREE_BYTES)
    end = np.minimum(first[run] + count[run] - 1, core)
    key = span_hashes(sums, core, core + length - _FREE_BYTES) + part.astype(np.uint64)
    return key, place[run], text[run], start, end - start + 1


class _Met:
    """The smallest id under which one task has met a passage; rare passages get forgotten."""

    def __init__(self) -> None:
        self.contents = np.zeros(1 << 18, np.uint64)
        self.ids = np.full(1 << 18, _LAST_ID)

    def earlier(self, contents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which passages are known to stand under a smaller id too."""
        slots = (contents >> np.uint64(46)).astype(np.int64)
        order = np.argsort(-ids, kind="stable")  # of several that take one slot, the smallest id stays
        news = order[((self.contents[slots] != contents) | (ids < self.ids[slots]))[order]]
        self.contents[slots[news]] = contents[news]
        self.ids[slots[news]] = ids[news]
        return (self.contents[slots] == contents) & (self.ids[slots] < ids)


def _passages(texts: DataFrame, length: int, wanted, varied, common) -> DataFrame:
    """All runs whose anchor also stands in another document, with their bytes if those vary.

    Equal runs of one document are one row with several ``places`` (pairs of 32-bit
    offsets). Runs known to be repeats have no ``id``.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _Met()
        for batch in batches:
            ids = batch["id"].fill_null(_LAST_ID).to_numpy(zero_copy_only=False)
            for first_row, data, offsets in text_blocks(batch["text"]):
                sums = prefix_hashes(data)
                runs = _gathered(sums, offsets, length)
                kept = may_hold(wanted.value, runs[0])
                often = kept & np.isin(runs[0], common.value)
                if often.any():
                    parts = _parted(sums, tuple(x[often] for x in runs), length)
                    runs = tuple(np.concatenate([x[kept & ~often], y]) for x, y in zip(runs, parts))
                else:
                    runs = tuple(x[kept] for x in runs)
                key, _, text, first, count = runs
                sent = may_hold(varied.value, key)
                if often.any():
                    sent[-len(parts[0]):] = True
                ends = first + count + length - 1
                content = span_hashes(sums, first, ends)
                rows = _row_keys(batch["id"], first_row, sums, offsets)[text]
                again = met.earlier(content, ids[first_row + text])
                yield _repeats(rows[again], (first - offsets[text])[again], (ends - offsets[text])[again])

                left = np.flatnonzero(~again)
                same = content[left] ^ rows[left].view(np.uint64)
                order = np.argsort(same, kind="stable")
                left, same = left[order], same[order]
                new = np.flatnonzero(np.append(True, same[1:] != same[:-1])[:len(same)])
                one = left[new]
                sizes = np.where(sent, ends - first, 0)[one]
                edges = np.concatenate([[0], np.cumsum(sizes)])
                picked = data[np.repeat(first[one] - edges[:-1], sizes) + np.arange(edges[-1])]
                yield pa.record_batch({
                    "key": key[one].view(np.int64),
                    "id": ids[first_row + text[one]],
                    "row": rows[one],
                    "places": _binary(np.stack([first - offsets[text], ends - offsets[text]], 1)[left].astype(np.int32),
                                      8 * np.append(new, len(left))),
                    "passage": _binary(picked, edges),
                })

    return texts.mapInArrow(emit, "key bigint, id bigint, row bigint, places binary, passage binary")


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that begin and end at ``edges``, in bytes."""
    return pa.Array.from_buffers(
        pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _merged(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Join spans of a row that touch; returns rows and spans as pairs of 32-bit offsets."""
    names, number = np.unique(rows, return_inverse=True)
    first, end = number << 32 | first, number << 32 | end
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    opens = np.append(True, first[1:] > end[:-1])[:len(first)]
    first, end = first[opens], end[np.append(opens[1:], True)[:len(end)]]
    spans = np.stack([first, end], 1).astype(np.uint32)
    return names[first >> 32], _binary(spans, np.arange(len(first) + 1) * 8)


def _repeats(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Spans that need no comparison any more, keyed by document."""
    rows, spans = _merged(rows, first, end)
    return pa.record_batch({
        "key": rows, "id": pa.nulls(len(rows), pa.int64()), "row": rows, "places": spans,
        "passage": _binary(np.zeros(0, np.uint8), np.zeros(len(rows) + 1))})


def _repeated_spans(length: int):
    """Find the repeats among passages that arrive by key and id, in blocks of whole keys.

    Passages without bytes equal all others of their key, so the first one's id decides.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last_key, smallest = None, 0
        for batch in batches:
            if not len(batch):
                continue
            key, ids = batch["key"].to_numpy(), batch["id"].fill_null(_LAST_ID).to_numpy()
            leads = np.flatnonzero(np.append(key[0] != last_key, key[1:] != key[:-1]))
            lead_ids = np.append(smallest, ids[leads])[np.searchsorted(leads, np.arange(len(key)), "right")]
            last_key, smallest = key[-1], lead_ids[-1]
            bare = pc.equal(pc.binary_length(batch["passage"]), 0)
            done = batch.filter(pc.and_(bare, pc.or_(batch["id"].is_null(), pa.array(ids > lead_ids))))
            yield pa.record_batch({"row": done["row"], "spans": done["places"]})
            batch = batch.filter(pc.invert(bare))
            if len(batch):
                held.append(batch)
            if sum(x["passage"].nbytes for x in held) < 2 * _BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on
            held = [table.slice(cut)]
            if cut:
                yield from _spans_of(table.slice(0, cut), length)
        if held:
            yield from _spans_of(pa.Table.from_batches(held).combine_chunks().to_batches()[0], length)

    return find


def _spans_of(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Removed spans of each passage, as pairs of 32-bit offsets into its document."""
    if not len(rows):
        return
    anchor, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
    offsets = np.frombuffer(rows["passage"].buffers()[1], np.int32)[rows["passage"].offset:][:len(rows) + 1].astype(np.int64)
    data = np.frombuffer(rows["passage"].buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]

    # Equal passages: the one with the smallest id stands for all, the others are repeats throughout.
    content = span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
    order = np.lexsort((ids, content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (content[order][1:] != content[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    leads = order[new]
    repeated = np.zeros(len(data), bool)  # by string start
    again = ids > ids[leads][group]
    counts = np.diff(offsets) - length + 1
    _mark(repeated, offsets[:-1][again], counts[again])

    # Anchors with several different passages: compare these in full, by blocks of whole anchors.
    several = np.flatnonzero(np.isin(anchor[leads], anchor[leads][1:][anchor[leads][1:] == anchor[leads][:-1]]))
    at = 0
    while at < len(several):
        sizes = np.cumsum(np.diff(offsets)[leads[several[at:]]])
        end = at + max(1, int(np.searchsorted(sizes, _BLOCK_BYTES)))
        while end < len(several) and anchor[leads[several[end]]] == anchor[leads[several[end - 1]]]:
            end += 1
        block = leads[several[at:end]]
        at = end
        lengths = np.diff(offsets)[block]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        where = np.repeat(offsets[block] - ends[:-1], lengths) + np.arange(ends[-1])
        starts_here = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths) <= np.repeat(lengths, lengths) - length
        smallest = _smallest_id(data[where], starts_here, np.repeat(ids[block], lengths), length)
        repeated[where[starts_here & (smallest < np.repeat(ids[block], lengths))]] = True
    # A repeated lead's strings are repeats in its equals of the same id too.
    same = np.flatnonzero(~again & (leads[group] != np.arange(len(ids))))
    for i in same:
        repeated[offsets[i]:offsets[i + 1]] = repeated[offsets[leads[group[i]]]:offsets[leads[group[i]] + 1]]

    found = np.flatnonzero(repeated)
    if not len(found):
        return
    passage = np.searchsorted(offsets, found, "right") - 1
    opens = np.ones(len(found), bool)
    opens[1:] = (np.diff(found) > length) | (np.diff(passage) > 0)
    first, last = found[opens], found[np.append(opens[1:], True)]
    owner = passage[opens]
    # The same spans apply at every place of the passage in its document.
    bounds = np.frombuffer(rows["places"].buffers()[1], np.int32)[rows["places"].offset:][:len(rows) + 1] // 8
    places = np.frombuffer(rows["places"].buffers()[2], np.int32)[::2]
    times = np.diff(bounds)[owner]
    place = places[np.repeat(bounds[owner] - np.cumsum(times) + times, times) + np.arange(times.sum())].astype(np.int64)
    names, spans = _merged(np.repeat(rows["row"].to_numpy()[owner], times), place + np.repeat(first - offsets[owner], times),
                           place + np.repeat(last - offsets[owner] + length, times))
    yield pa.record_batch({"row": names, "spans": spans})


def _mark(flags: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
    ends = np.concatenate([[0], np.cumsum(counts)])
    flags[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])] = True


def _suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``length`` symbols; ties stay in place order."""
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(7, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(7):  # nine bits each
        key = key << np.uint64(9) | padded[i:i + size]
    covered = 7
    order = np.argsort(key, kind="stable")
    while covered < length:
        rank = np.empty(size, np.uint64)
        ordered = key[order]
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        key = rank << np.uint64(32)
        key[:-covered] |= rank[covered:]
        order = np.argsort(key, kind="stable")
        covered *= 2
    return order


def _smallest_id(data: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each place, the smallest id among counted places with the same next ``length`` bytes.

    ``differs`` marks suffixes that share fewer than the current number of bytes with the
    one before them. Sorting the transform leads from each suffix to its tail, one byte
    shorter; two neighbours share one byte more than their tails do.
    """
    symbols = np.append(data.astype(np.int16) + 1, np.int16(0))  # the end sorts before all bytes
    order = _suffix_order(symbols, length + 1)
    transform = symbols[order - 1]  # the symbol before each suffix
    tails = np.argsort(transform, kind="stable").astype(np.int32)
    head = transform[tails]
    differs = np.append(True, head[1:] != head[:-1])
    undecided = np.flatnonzero(~differs)
    for _ in range(length - 1):
        interval = np.cumsum(differs, dtype=np.int32)
        parted = interval[tails[undecided]] != interval[tails[undecided - 1]]
        differs[undecided[parted]] = True
        undecided = undecided[~parted]
    counted = np.where(np.append(counts, False), np.append(ids, _LAST_ID), _LAST_ID)
    smallest = np.minimum.reduceat(counted[order], np.flatnonzero(differs))
    out = np.empty(len(symbols), np.int64)
    out[order] = smallest[np.cumsum(differs) - 1]
    return out[:-1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in batches:
        rows = []
        for number, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
            raw, kept, upto, runs = (text.as_py() or "").encode(), [], 0, 0
            for first, end in sorted(np.frombuffer(b"".join(spans.as_py() or ()), np.int32).reshape(-1, 2).tolist()):
                if first > upto or not runs:
                    kept.append(raw[upto:first])
                    runs += 1
                upto = max(upto, end)
            kept = b"".join([*kept, raw[upto:]])
            rows.append((number.as_py(), len(raw), len(raw) - len(kept), runs, kept))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])
