"""Find licence names and notices in texts through a positional index of their rare words.

Words are weighed by how few documents hold them. The index lists, for the rarest word of
every key phrase, where it stands in its notice. Each such word in a text is looked up
there and points to one place where the phrase would begin; the places that the phrase's
next rarest words point to are intersected with it, down to its commonest word, so only
whole phrases are left. A notice is found where all its key phrases stand in about the
distances that they have in the notice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.licenses import NAMES, NOTICES, License
from carelake.llm.words import ALPHANUMERIC, text_blocks, word_hashes

#: Words that names, years and line wraps may add to a notice or take from it between two key phrases.
MAX_DRIFT = 30

_TABLE_BITS = 0xFFFF


def scan_licenses(
    texts: DataFrame,
    names: Sequence[License] = NAMES,
    notices: Sequence[License] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label every text with the licences that it names or whose notices it bears.

    Words are runs of letters and digits, with A-Z lower-cased. Returns one row for each input
    row: ``id_col``, ``n_words``, ``names`` (label and first word of every place where a name
    stands, by place), ``labels`` (of names and notices, sorted, each once) and ``score``, the
    greatest share of any licence's key phrases found together: 1 if a label was given, 0 if
    the text holds no key phrase. NULL and empty texts have no words. Repeated rows stay
    repeated. Other columns are ignored.

    The first of two passes over the texts counts in how many each of the index's words occurs.
    Texts never leave the task that reads them; what is sent to tasks grows with the notices only.
    """
    licenses = [*names, *notices]
    phrases = [(number, place, words) for number, license_ in enumerate(licenses) for place, words in _phrases(license_)]
    rows = texts.select(texts[id_col].alias("id"), texts[text_col].cast("string").alias("text"))
    held_by = document_frequencies(rows, np.unique(np.concatenate([words for *_, words in phrases])))
    index = [(number, place, words, sorted(range(len(words)), key=lambda i: held_by.get(int(words[i]), 0)))
             for number, place, words in phrases]
    rarest = np.zeros(_TABLE_BITS + 1, bool)
    for *_, words, order in index:
        rarest[words[order[0]] & np.uint64(_TABLE_BITS)] = True
    n_names, labels = len(names), [x.label for x in licenses]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"]):
                words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
                looked_up = np.flatnonzero(rarest[words & np.uint64(_TABLE_BITS)])
                places: list[list[tuple[np.ndarray, int]]] = [[] for _ in labels]
                for number, place, phrase, order in index:
                    places[number].append((_phrase_places(words, bounds, looked_up, phrase, order), place))
                named, found, score = [], [], np.zeros(len(offsets) - 1)
                for number, at in enumerate(places):
                    if not any(len(where) for where, _ in at):
                        continue
                    text, share = _share_together(at, bounds)
                    np.maximum.at(score, text, share)
                    found += [(t, labels[number]) for t in np.unique(text[share == 1]).tolist()]
                    if number < n_names:
                        named += [(t, s, labels[number]) for t, s in zip(text.tolist(), at[0][0].tolist())]
                yield _result(batch["id"].slice(first_row, len(score)), bounds, sorted(named), sorted(set(found)), score)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words bigint, names array<struct<label:string,start:bigint>>, "
                                 "labels array<string>, score double").withColumnRenamed("id", id_col)


def license_summary(texts: DataFrame) -> DataFrame:
    """Number, first and last place of the licence names in every text, and all labels as text."""
    return scan_licenses(texts).select(
        "doc_id", "n_words", F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many texts each word of a small vocabulary (hashes) occurs; words that never do are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(_TABLE_BITS + 1, bool)
        known[vocabulary & np.uint64(_TABLE_BITS)] = True
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
                at = np.flatnonzero(known[words & np.uint64(_TABLE_BITS)])
                which = np.minimum(np.searchsorted(vocabulary, words[at]), len(vocabulary) - 1)
                at, which = (x[vocabulary[which] == words[at]] for x in (at, which))
                text = np.searchsorted(bounds, at, "right") - 1
                total += np.bincount(np.unique(text * len(vocabulary) + which) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": vocabulary.view(np.int64), "texts": total})

    counted = texts.select("text").mapInArrow(count, "word bigint, texts bigint")
    held_by = counted.groupBy("word").agg(F.sum("texts").alias("texts")).where("texts > 0").collect()
    return {row["word"] % (1 << 64): row["texts"] for row in held_by}


def _hashes(text: str) -> np.ndarray:
    (_, data, offsets), = text_blocks(pa.array([text]))
    return word_hashes(data, offsets, ALPHANUMERIC)[0]


def _phrases(license_: License) -> Iterator[tuple[int, np.ndarray]]:
    """Place in the notice and words of each key phrase."""
    notice, place = _hashes(license_.notice), 0
    for phrase in map(_hashes, license_.phrases):
        while not np.array_equal(notice[place:place + len(phrase)], phrase):
            place += 1
            if place > len(notice):
                raise ValueError(f"a key phrase of {license_.label!r} is not in its notice")
        yield place, phrase


def _phrase_places(words: np.ndarray, bounds: np.ndarray, looked_up: np.ndarray, phrase: np.ndarray,
                   order: list[int]) -> np.ndarray:
    """Where a phrase begins: its words' places intersected from the rarest to the commonest."""
    at = looked_up[words[looked_up] == phrase[order[0]]] - order[0]
    at = at[(at >= 0) & (at + len(phrase) <= len(words))]
    for i in order[1:]:
        at = at[words[at + i] == phrase[i]]
    return at[at + len(phrase) <= bounds[np.searchsorted(bounds, at, "right")]]  # not across two texts


def _share_together(places: list[tuple[np.ndarray, int]], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that holds each found phrase of a licence, and the share of its phrases that stand around it.

    Each phrase tells where the whole notice would begin; phrases belong together if they agree on that.
    """
    texts = [np.searchsorted(bounds, where, "right") - 1 for where, _ in places]
    # Texts are moved apart, so that phrases of two texts never agree.
    apart = 2 * MAX_DRIFT + max(place for _, place in places)
    begins = [where - place + text * apart for (where, place), text in zip(places, texts)]
    every = np.concatenate(begins)
    agree = sum((np.searchsorted(one, every + MAX_DRIFT, "right") > np.searchsorted(one, every - MAX_DRIFT)).astype(int)
                for one in begins)
    return np.concatenate(texts), agree / len(places)


def _result(ids: pa.Array, bounds: np.ndarray, named: list, found: list, score: np.ndarray) -> pa.RecordBatch:
    rows = np.arange(len(score) + 1)
    text = np.array([t for t, *_ in named], np.int64)
    places = pa.StructArray.from_arrays(
        [pa.array([label for *_, label in named], pa.string()),
         pa.array(np.array([s for _, s, _ in named], np.int64) - bounds[text])], ["label", "start"])
    labelled = np.array([t for t, _ in found], np.int64)
    return pa.record_batch({
        "id": ids, "n_words": np.diff(bounds).astype(np.int64),
        "names": pa.ListArray.from_arrays(np.searchsorted(text, rows).astype(np.int32), places),
        "labels": pa.ListArray.from_arrays(
            np.searchsorted(labelled, rows).astype(np.int32), pa.array([label for _, label in found], pa.string())),
        "score": score})
