"""Find documents that contain passages of benchmark items, by winnowed fingerprints.

Of the word k-grams in every sliding window only the one with the smallest hash is kept,
in documents and items alike. Two texts that share a whole window keep the same k-gram
there, so joining the kept ones misses no shared passage. Each match is then extended
word by word, and counts when it covers a full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.membership import key_filter, may_hold
from carelake.llm.words import ALPHANUMERIC, prefix_hashes, run_hashes, span_hashes, text_blocks, window_minima, word_hashes

_KEPT = "array<struct<key:bigint,first:int,words:int,before:array<bigint>,after:array<bigint>>>"


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Count each document's words that lie in passages shared with benchmark items.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    Words are runs of letters and digits, with A-Z lower-cased; NULL texts have none.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any passage), ``n_items``,
    ``item_ids`` (items with a passage in the document, sorted as text) and
    ``contaminated``, one row per document. Rows with the same id and text count once;
    rows with the same id and other texts stay apart. Items without an id are matched but
    not listed. Other columns are ignored.

    Only documents' kept k-grams that may occur in the benchmark leave the scan, so the
    shuffle grows with the contamination, not with the corpus.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    index = (
        _fingerprints(items.withColumnRenamed("item_id", "id"), window, gram, range(1, window), None)
        .select(F.col("id").alias("item_id"), F.inline("kept"))
        .select("key", "item_id", "words", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
        .distinct()
        .checkpoint()
    )
    short = [row["words"] for row in index.where("item_before is null").select("words").distinct().collect()]
    wanted = spark.sparkContext.broadcast(key_filter(index, "key"))

    # A document without candidates joins on a hash of its own, which spreads such rows evenly.
    found = (
        _fingerprints(texts, window, gram, short, wanted)
        .select("id", "text_hash", "n_words", F.explode_outer("kept").alias("hit"))
        .select("id", "text_hash", "n_words", "hit.first", "hit.before", "hit.after",
                F.coalesce("hit.key", F.xxhash64("id", "text_hash")).alias("key"))
        .join(index, "key", "left")
    )
    back, ahead = _same(found, "before", "item_before", window - gram), _same(found, "after", "item_after", window - gram)
    is_short = F.col("item_before").isNull()
    spans = found.select(
        "id", "text_hash", "n_words", "item_id",
        F.when(is_short | (back + ahead + gram >= window), F.struct(
            F.when(is_short, F.col("first")).otherwise(F.col("first") - back).alias("first"),
            F.when(is_short, F.col("first") + F.col("words")).otherwise(F.col("first") + gram + ahead).alias("end"),
        )).alias("span"),
    ).withColumn("span", F.when(F.col("span.end").isNotNull(), F.col("span")))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).alias("upto")),
        lambda sofar, span: F.struct(
            (sofar["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(sofar["upto"], span["first"]))).alias("hit"),
            F.greatest(sofar["upto"], span["end"]).alias("upto")),
        lambda sofar: sofar["hit"],
    )
    return (
        spans.groupBy("id", "text_hash")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
             F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id").cast("string"))).alias("items"))
        .select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"),
                F.size("items").cast("bigint").alias("n_items"), F.array_sort("items").alias("item_ids"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def _same(found: DataFrame, a: str, b: str, most: int) -> Column:
    """How many words from the start of two lists agree."""
    equal = [F.coalesce(F.get(a, F.lit(i)) == F.get(b, F.lit(i)), F.lit(False)) for i in range(most)]
    upto = [reduce(lambda x, y: x & y, equal[:i + 1]) for i in range(most)]
    return reduce(lambda x, y: x + y, [x.cast("int") for x in upto], F.lit(0))


def _winnowed(hashes: np.ndarray, size: int) -> np.ndarray:
    """Mark each hash that is the smallest of any ``size`` consecutive ones."""
    if len(hashes) < size:
        return np.zeros(len(hashes), bool)
    edge = np.full(size - 1, ~np.uint64(0))
    # The largest of the minima of all windows around a hash is the hash itself if one of them kept it.
    return hashes == ~window_minima(np.concatenate([edge, ~window_minima(hashes, size), edge]), size)


def _fingerprints(texts: DataFrame, window: int, gram: int, short: list[int] | range, wanted) -> DataFrame:
    """Word count, text hash and kept k-grams of every text, with the words around each.

    ``short`` lists the lengths of whole short items: with ``wanted`` unset (the items
    themselves), a text of such a length is kept whole; otherwise all runs of these
    lengths that may be wanted are.
    """
    around = window - gram

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"]):
                words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
                sizes = np.diff(bounds)
                hits = []
                for length in [gram, *short]:
                    runs = run_hashes(words, length)
                    if length == gram:
                        kept = _winnowed(runs, window - gram + 1)
                        if wanted is not None:
                            kept &= may_hold(wanted.value, runs)
                        _append(hits, runs, np.flatnonzero(kept), bounds, length, sizes >= window)
                    if length in short:
                        whole = wanted is None
                        at = bounds[:-1][sizes == length] if whole else np.flatnonzero(may_hold(wanted.value, runs))
                        _append(hits, runs, at, bounds, -length, sizes == length if whole else sizes >= length)
                key, at, length, text = (np.concatenate(x) for x in zip(*hits))
                order = np.argsort(text, kind="stable")
                key, at, length, text = key[order], at[order], length[order], text[order]
                structs = pa.StructArray.from_arrays([
                    pa.array(key.view(np.int64)),
                    pa.array((at - bounds[text]).astype(np.int32)),
                    pa.array(np.abs(length).astype(np.int32)),
                    _context(words, at[:, None] - 1 - np.arange(around), bounds, text, length),
                    _context(words, at[:, None] + gram + np.arange(around), bounds, text, length),
                ], ["key", "first", "words", "before", "after"])
                ends = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch["id"].slice(first_row, len(sizes)),
                    "text_hash": span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]).view(np.int64),
                    "n_words": sizes.astype(np.int64),
                    "kept": pa.ListArray.from_arrays(ends, structs),
                })

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(emit, f"id {kind}, text_hash bigint, n_words bigint, kept {_KEPT}")


def _append(hits: list, runs: np.ndarray, at: np.ndarray, bounds: np.ndarray, length: int, texts: np.ndarray) -> None:
    """Note runs that end inside their text; a negative length marks a whole short item."""
    text = np.searchsorted(bounds, at, "right") - 1
    inside = (at + abs(length) <= bounds[text + 1]) & texts[text]
    at, text = at[inside], text[inside]
    hits.append((runs[at], at, np.full(len(at), length), text))


def _context(words: np.ndarray, places: np.ndarray, bounds: np.ndarray, text: np.ndarray, length: np.ndarray) -> pa.Array:
    """The words at ``places``, NULL beyond the text's ends; a NULL list for short items."""
    outside = (places < bounds[text][:, None]) | (places >= bounds[text + 1][:, None])
    values = words[np.where(outside, 0, places)].view(np.int64) if len(words) else np.zeros(places.shape, np.int64)
    ends = np.arange(len(text) + 1, dtype=np.int32) * places.shape[1]
    lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel(), mask=outside.ravel()))
    return pa.array([None if n < 0 else x for n, x in zip(length, lists.to_pylist())], lists.type) if (length < 0).any() else lists
