"""Find stretches of a text that repeat themselves at once, and cut the repeats.

Squares, two equal neighbouring stretches, are caught online with dyadic blocks. Every
completed block of 2, 4, 8, ... words is a catcher for the squares whose half is about as
long as the block: as words are appended, the newest words of that length are compared
with the one catcher in reach. A hit is followed word by word in both directions, and
squares with the same distance merge into one run. Each appended word costs one comparison
for each block size, so a text of n words takes about n log n steps.

The words of a batch of texts are appended together as arrays, with a mark of its own
before each text that no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import NON_BLANK, mix, prefix_hashes, span_hashes, text_blocks

#: A run repeats its period at least this often, and has at least this many words.
MIN_REPEATS, MIN_WORDS = 4, 6

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and keep each run's first period only.

    Words are separated by blanks and compared as they are. A run is a longest stretch of
    words whose smallest period fits into it four times or more and that has six words or more.

    Returns one row for each input row: ``id_col``, ``n_words``, ``runs`` (start, length and
    period in words, counted from 0, by start, then period) and ``collapsed``, the kept words
    joined by one blank. A word goes when any run holds it after that run's first period.
    NULL, empty and blank texts have no words and give an empty text. Repeated rows stay
    repeated. Other columns are ignored.

    Texts never leave the task that reads them.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"]):
                words, sizes = _words(data, offsets)
                start, length, period, text = _text_runs(words, sizes)
                ends = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                raw = data.tobytes()
                collapsed = []
                for i in range(len(sizes)):
                    kept = raw[offsets[i]:offsets[i + 1]].split()
                    if ends[i] < ends[i + 1]:
                        keep = np.ones(len(kept), bool)
                        for j in range(ends[i], ends[i + 1]):
                            keep[start[j] + period[j]:start[j] + length[j]] = False
                        kept = compress(kept, keep)
                    collapsed.append(b" ".join(kept))
                yield pa.record_batch({
                    "id": batch["id"].slice(first_row, len(sizes)),
                    "n_words": sizes.astype(np.int64),
                    "runs": pa.ListArray.from_arrays(ends, runs),
                    "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                })

    rows = texts.select(texts[id_col].alias("id"), texts[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {kind}, n_words bigint, runs {_RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words as they are written, and each text's number of words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(NON_BLANK), bool)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return span_hashes(prefix_hashes(data), starts, ends), np.diff(np.searchsorted(starts, offsets))


def _text_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, and the text it lies in, in order."""
    marks = np.cumsum(sizes) - sizes + np.arange(len(sizes))
    stream = np.empty(len(words) + len(sizes), np.uint64)
    is_word = np.ones(len(stream), bool)
    is_word[marks] = False
    stream[is_word] = words
    stream[marks] = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    start, end, period = _runs(stream, int(sizes.max(initial=0)))
    text = np.searchsorted(marks, start, "right") - 1
    order = np.lexsort((period, start))
    return (start - marks[text] - 1)[order], (end - start)[order], period[order], text[order]


def _runs(stream: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run among the appended words."""
    sums = prefix_hashes(stream)
    found = [np.zeros((3, 0), np.int64)]
    known_to = np.zeros(len(stream) + 1, np.int64)  # the farthest end of runs that start up to here
    block = 2
    # A run repeats four times, so its square at distance q goes on for 3q words. Any such
    # stretch holds a whole block of the size that serves q.
    while (nearest := (2 * block + 1) // 3) <= longest // MIN_REPEATS:
        farthest = min((4 * block + 1) // 3 - 1, longest // MIN_REPEATS)
        first = np.arange(len(stream) - block + 1)
        newest = np.concatenate([span_hashes(sums, first, first + block), np.zeros(farthest, np.uint64)])
        catchers = newest[:len(first):block]
        reach = np.lib.stride_tricks.sliding_window_view(newest, farthest - nearest + 1)[nearest::block]
        catcher, distance = np.nonzero(reach[:len(catchers)] == catchers[:len(reach), None])
        at, distance = catcher * block, distance + nearest
        # Inside a known run of a shorter period, only multiples of that period can match.
        new = known_to[at] < at + distance + block
        at, distance = at[new], distance[new]
        if len(at):
            start = at - _agreeing(sums, at, at + distance, longest, -1)
            end = at + distance + _agreeing(sums, at, at + distance, longest, 1)
            long_enough = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * distance)
            runs = np.unique(np.stack([start, end, distance])[:, long_enough], axis=1)
            found.append(runs)
            np.maximum.at(known_to, runs[0], runs[1])
            np.maximum.accumulate(known_to, out=known_to)
        block *= 2
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # The same stretch also repeats at multiples of its smallest period.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[smallest], end[smallest], period[smallest]


def _agreeing(sums: np.ndarray, a: np.ndarray, b: np.ndarray, longest: int, way: int) -> np.ndarray:
    """How many words agree from each place in ``a`` and in ``b`` on, onwards or backwards."""
    most = len(sums) - 1 - b if way > 0 else a
    count = np.zeros(len(a), np.int64)
    step = 1 << max(0, longest.bit_length())
    while step:
        more = count + step
        open_ = np.flatnonzero(more <= most)
        x, y, n = a[open_], b[open_], more[open_]
        same = (span_hashes(sums, x, x + n) == span_hashes(sums, y, y + n) if way > 0
                else span_hashes(sums, x - n, x) == span_hashes(sums, y - n, y))
        count[open_[same]] = n[same]
        step >>= 1
    return count


def run_digests(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Summarise the runs of every text: their number, the one that repeats most, and digests.

    The greatest ratio of length to period wins, ties by the smaller start, then period; a
    text without runs has NULL there. ``runs_sha256`` covers a line ``start,length,period``
    for each run, ``collapsed_sha256`` the text without the repeats.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(texts, id_col, text_col).withColumn("most", most).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
