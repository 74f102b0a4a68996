"""Find near-duplicate embeddings through a product-quantised index.

Vectors fall into lists around coarse centres. What is left of a vector after its centre
is taken away is coded piece by piece with small codebooks. A query reads the lists with the
nearest centres, estimates distances there from a table of its distances to the code words,
and computes the cosine only for vectors whose estimate leaves room for a link.

A code's known error is added to the distance that it may be off by, so within the lists
that are read no link is lost. A pair is missed only if neither vector reads the other's
list. An exact search reads every list unless its cell lies farther away than linked
vectors can be; by the triangle inequality it finds all links, at a cost that grows almost
with the square of the vectors.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected_components

_PIECES, _CODE_WORDS = 8, 32
#: At most so many vectors of a list, and so many queries, meet in one task at a time.
_CELL_ROWS = 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.95,
    sample_rows: int = 20_000,
    read_lists: int | None = 8,
) -> DataFrame:
    """Link vectors with a cosine of ``least_cosine`` or more, and group them by chains of links.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and ``kept``
    (whether that is its own). Vectors that are NULL, zero, or hold NULL or non-finite
    numbers link with nothing. Vectors of each length have an index of their own. Equal vectors
    are compared once for all. A row without an id is its own component, without a name.
    Other columns are ignored.

    An index is fitted on at most ``sample_rows`` vectors picked by hash; all are indexed.
    Each vector reads its ``read_lists`` nearest lists; None searches exactly.
    """
    number = "float" if embeddings.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{number}>").alias("vector"))
    usable = (
        F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    usable = rows.where(usable & F.col("id").isNotNull())
    alone = rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    lengths = [row["n"] for row in usable.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return _named(alone, id_col)
    results = reduce(DataFrame.union, [
        _search(usable.where(F.size("vector") == n), least_cosine, sample_rows, read_lists, number) for n in lengths])
    linked = usable.join(results, "vector").select("id", "n_links", "component_id")
    return _named(linked.union(alone.join(usable.select("id").distinct(), "id", "left_anti")), id_col)


def _search(usable: DataFrame, least_cosine: float, sample_rows: int, read_lists: int | None, number: str) -> DataFrame:
    """Number of links and component of every distinct vector; all have the same length."""
    spark = usable.sparkSession
    classes = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()

    total = classes.count()
    sample = classes.orderBy(F.xxhash64("first")).limit(sample_rows).select("vector").toArrow()
    index = spark.sparkContext.broadcast(fit_index(_matrix(sample["vector"].combine_chunks()), total))
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-6

    def describe(batches):
        for batch in batches:
            lists, codes, errors, probes = encode(index.value, _matrix(batch["vector"]), reach, read_lists)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in probes])]).astype(np.int32)
            yield pa.record_batch({
                "first": batch["first"], "copies": batch["copies"], "vector": batch["vector"], "list": lists,
                "codes": pa.array([x.tobytes() for x in codes], pa.binary()), "error": errors,
                "probes": pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *probes])),
            })

    id_type = classes.schema["first"].dataType.simpleString()
    coded = classes.mapInArrow(
        describe, f"first {id_type}, copies bigint, vector array<{number}>, list int, codes binary, error double, "
        "probes array<int>").checkpoint()
    asked = coded.select(
        F.col("first").alias("query"), F.col("copies").alias("query_copies"), F.col("vector").alias("query_vector"),
        F.col("list").alias("own"), F.explode("probes").alias("list"))

    # Cut full lists, and the queries to them, into blocks; every block of one meets every block of the other.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / _CELL_ROWS).cast("int").alias(name))

    cells = blocks(coded, "held").join(blocks(asked, "asking"), "list")

    def spread(df: DataFrame, id_name: str, own: str, other: str) -> DataFrame:
        return (
            df.join(F.broadcast(cells), "list")  # one row per list, and lists are at most 4096
            .withColumn(f"{own}_block", F.pmod(F.xxhash64(id_name), F.col(own)).cast("int"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("held", "asking")
        )

    keys = ["list", "held_block", "asking_block"]
    links = (
        spread(asked, "query", "asking", "held").groupBy(keys)
        .cogroup(spread(coded, "first", "held", "asking").groupBy(keys))
        .applyInArrow(_compare(index, least_cosine, reach), f"first {id_type}, links bigint, hub {id_type}")
    ).checkpoint()

    groups = connected_components(links.where("first != hub"), "first", "hub")
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    return (
        classes.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
    )


def _named(df: DataFrame, id_col: str) -> DataFrame:
    kept = F.col("id").eqNullSafe(F.col("component_id"))
    return df.select(F.col("id").alias(id_col), "n_links", "component_id", kept.alias("kept"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1, keepdims=True, initial=1e-300)  # keeps squares in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly picked points; a centre without points stays where it is."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _pieces(width: int) -> list[slice]:
    edges = np.linspace(0, width, min(_PIECES, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def fit_index(sample: np.ndarray, total: int) -> dict[str, object]:
    """Coarse centres, about as many as the square root of all vectors, and the residual codebooks."""
    centres = _centres(sample, max(1, min(4096, len(sample) // 16 + 1, round(math.sqrt(total)))))
    rest = sample - centres[_squares(sample, centres).argmin(1)]
    return {"centres": centres, "books": [_centres(rest[:, piece], _CODE_WORDS) for piece in _pieces(sample.shape[1])]}


def encode(index: dict, vectors: np.ndarray, reach: float,
           read_lists: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each vector's list, codes, coding error, and the lists that it has to read.

    Those are the ``read_lists`` nearest ones, its own first. In an exact search, a vector may have a neighbour in another list's cell only if the plane halfway between
    the two centres is within ``reach``; of two lists, the one with the smaller number
    reads the other.
    """
    centres = index["centres"]
    squares = _squares(vectors, centres)
    own = squares.argmin(1)
    apart = np.sqrt(_squares(centres, centres))
    rest = vectors - centres[own]
    codes, error = [], np.zeros(len(vectors))
    for piece, book in zip(_pieces(vectors.shape[1]), index["books"]):
        distances = _squares(rest[:, piece], book)
        codes.append(distances.argmin(1).astype(np.uint8))
        error += distances.min(1)
    if read_lists is not None:
        count = min(read_lists, len(centres))
        nearest = np.argpartition(squares, count - 1, axis=1)[:, :count].astype(np.int32)
        return own.astype(np.int32), np.array(codes, np.uint8).T, np.sqrt(error), list(nearest)
    probes = []
    for i, row in enumerate(squares):
        near = np.argpartition(row, min(8, len(row) - 1))[:8]
        planes = (row[None, :] - row[near, None]) / np.maximum(2 * apart[near], 1e-12)
        needed = (planes <= reach + 1e-9) | (apart[near] == 0)
        read = np.flatnonzero(needed.all(0))
        probes.append(np.union1d(read[read > own[i]], own[i]).astype(np.int32))
    return own.astype(np.int32), np.array(codes, np.uint8).T, np.sqrt(error), probes


def _compare(index, least_cosine: float, reach: float):
    """Links between a block of queries and a block of a list.

    Gives each linked vector's number of links and a hub of its group within the block,
    so that what leaves the task grows with the vectors, not with the pairs.
    """

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        empty = pa.table({"first": held["first"].slice(0, 0), "links": pa.array([], pa.int64()), "hub": held["first"].slice(0, 0)})
        if not len(asking) or not len(held):
            return empty
        queries, vectors = _matrix(asking["query_vector"].combine_chunks()), _matrix(held["vector"].combine_chunks())
        number = held["list"][0].as_py()
        codes = np.frombuffer(b"".join(held["codes"].to_pylist()), np.uint8).reshape(len(held), -1)
        rest = queries - index.value["centres"][number]
        estimate = np.zeros((len(queries), len(vectors)))
        for i, (piece, book) in enumerate(zip(_pieces(queries.shape[1]), index.value["books"])):
            estimate += _squares(rest[:, piece], book)[:, codes[:, i]]
        room = (reach + held["error"].to_numpy() + 1e-6) ** 2
        a, b = np.nonzero(estimate <= room)
        ids = np.array(asking["query"].to_pylist() + held["first"].to_pylist())
        inside = (asking["own"].to_numpy() == number)[a]  # pairs within a list come up twice
        b += len(queries)
        ahead = ~inside | (ids[a] < ids[b])
        a, b = a[ahead], b[ahead]
        cosine = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", queries[a[i:i + 65536]], vectors[b[i:i + 65536] - len(queries)])
            for i in range(0, len(a), 65536)])
        a, b = a[cosine >= least_cosine], b[cosine >= least_cosine]
        # A vector that reads the query's list finds the pair too; it counts in the list with the greater number.
        own, read = asking["own"].to_numpy(), held["probes"].to_pylist()
        once = np.array([own[i] <= number or own[i] not in read[j - len(queries)]
                         for i, j in zip(a, b)], bool)
        a, b = a[once], b[once]
        if not len(a):
            return empty
        copies = np.concatenate([asking["query_copies"].to_numpy(), held["copies"].to_numpy()])
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        hub = np.arange(len(ids))
        while True:  # every vector takes the smallest place that it knows of
            before = hub.copy()
            low = np.minimum(hub[a], hub[b])
            np.minimum.at(hub, a, low)
            np.minimum.at(hub, b, low)
            hub = hub[hub]
            if (hub == before).all():
                break
        linked = np.flatnonzero(links)
        return pa.table({
            "first": pa.array(ids[linked], empty["first"].type), "links": links[linked].astype(np.int64),
            "hub": pa.array(ids[hub[linked]], empty["first"].type)})

    return compare
