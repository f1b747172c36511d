"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the two codebooks form a
grid of cells.  A vector is stored in the cell of its two nearest centroids, and
asks the cells that may hold a partner, nearest first: the multi-sequence
traversal combines the two sorted lists of distances to cell borders, and ends
at the distance that finds the wanted share of partners.  That distance is
measured on sampled vectors, each with a partner just at the least cosine, where
partners are hardest to find.  Two vectors in different cells meet once, when the
one in the lower cell asks the other's.

Cells are compared in tiles of bounded size, each a matrix product in double
precision.  A tile returns link counts and a group label for its vectors, never
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import pieces, staged
from payscope.llm.components import connected_components

MEASURED_ON = 2000  # sampled vectors that the traversal's end is measured on, about
PER_CELL = 1000  # vectors in a cell of the grid, about
MOST_CENTROIDS = 512  # of each half
RECALL = 0.98  # share of the partners at the least cosine that the traversal finds
FITTED_ON = 20_000  # vectors that the codebooks are fitted on, about; all are indexed
TILE = 2000  # stored and asking vectors of a tile, about
SEED = 11


def fit_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """K-means centroids of a bounded sample."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return np.unique(centres, axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T, 0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, and the least squared distance to each centroid's cell."""
    squared = squared_distances(points, centres)
    nearest = np.argmin(squared, axis=1)
    apart = np.sqrt(squared_distances(centres, centres))
    gap = squared - squared[np.arange(len(points)), nearest][:, None]
    border = np.divide(gap, 2 * apart[nearest], out=np.zeros_like(gap), where=apart[nearest] > 0)
    return nearest, np.maximum(border - 1e-9, 0) ** 2


def traverse(left: np.ndarray, right: np.ndarray, most: float) -> list[tuple[int, int]]:
    """Cells of the grid by increasing sum of both distances, up to ``most``."""
    by_left, by_right = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    a, b = left[by_left].tolist(), right[by_right].tolist()
    queue, found = [(a[0] + b[0], 0, 0)], []
    while queue and queue[0][0] <= most:
        _, i, j = heappop(queue)
        found.append((by_left[i], by_right[j]))
        if j + 1 < len(b):
            heappush(queue, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(queue, (a[i + 1] + b[0], i + 1, 0))
    return found


def stopping_distance(points: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], least: float, recall: float) -> float:
    """How far the traversal must go to find ``recall`` of the partners with a cosine of ``least``.

    Each of the unit vectors ``points`` gets one partner in a random direction.
    No partner lies beyond the distance of two such vectors, so a recall of one goes that far.
    """
    farthest = 2 - 2 * least + 1e-9
    if recall >= 1:
        return farthest
    away = np.random.default_rng(SEED).normal(size=points.shape)
    away -= (away * points).sum(axis=1)[:, None] * points
    partners = least * points + np.sqrt(1 - least ** 2) * unit_length(away)
    half, rows = len(codebooks[0][0]), np.arange(len(points))
    cells, costs = [], []
    for vectors, others in ((points, partners), (partners, points)):
        (a, left), (b, right) = (border_distances(vectors[:, part], centres)
                                 for part, centres in zip((slice(half), slice(half, None)), codebooks))
        (to_a, _), (to_b, _) = (border_distances(others[:, part], centres)
                                for part, centres in zip((slice(half), slice(half, None)), codebooks))
        cells.append(a * len(codebooks[1]) + b)
        costs.append(left[rows, to_a] + right[rows, to_b])
    asked = np.where(cells[0] < cells[1], costs[0], costs[1])
    return min(farthest, float(np.quantile(asked, recall)) + 1e-9)


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a row of zeros stays."""
    length = np.sqrt((vectors ** 2).sum(axis=1))[:, None]
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def compare_tile(stored: np.ndarray, asking: np.ndarray, keys: np.ndarray, ask_keys: np.ndarray,
                 copies: np.ndarray, ask_copies: np.ndarray, visits: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in a tile: keys of vectors, the links they gain, and a label that linked vectors share.

    ``visits`` marks asking vectors from another cell.  Their links count on both
    sides here; vectors of the cell itself ask each other, so each side has its turn.
    """
    linked = (asking @ stored.T >= least) & (ask_keys[:, None] != keys[None, :])
    ask, store = np.nonzero(linked)
    if not len(ask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gained, ask_gained = (ask_copies * visits) @ linked, linked @ copies
    turned = np.argsort(store, kind="stable")
    ask_first, store_first = np.flatnonzero(np.diff(ask, prepend=-1)), np.flatnonzero(np.diff(store[turned], prepend=-1))
    some_ask, some_store = ask[ask_first], store[turned][store_first]
    label, ask_label = keys.copy(), ask_keys.copy()
    while True:
        ask_label[some_ask] = np.minimum(ask_label[some_ask], np.minimum.reduceat(label[store], ask_first))
        new = np.minimum(label[some_store], np.minimum.reduceat(ask_label[ask[turned]], store_first))
        if (new == label[some_store]).all():
            break
        label[some_store] = new
    return (np.r_[ask_keys[some_ask], keys[some_store]],
            np.r_[ask_gained[some_ask], gained[some_store]].astype(np.int64), np.r_[ask_label[some_ask], label[some_store]])


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     least_cosine: float = 0.95, recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group them.

    ``recall`` is the share of links just at ``least_cosine`` that the search is
    to find; closer vectors are found more often, and a recall of one finds all.
    No pair below ``least_cosine`` is ever linked.

    Returns a row per input row: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own).
    Vectors that are null, zero, or hold a null or a non-finite component link
    with nothing; neither do vectors of another length than most.  Equal vectors
    are compared once and count as often as they occur.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    number, packed_as = ("float", "<f4") if single else ("double", "<f8")  # stored and shuffled; compared as double
    sound = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(value, lambda x: x != 0), F.lit(False))
    source = staged(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast(f"array<{number}>").alias("vector"))
                    .withColumn("length", F.when(sound, F.size("vector")))
                    .withColumn("row", F.monotonically_increasing_id()), "vectors")
    lengths = source.where("length is not null").groupBy("length").count().orderBy(F.desc("count"), "length").first()
    usable = source.where(F.col("length") == (lengths.length if lengths else -1))
    distinct = staged(usable.groupBy("vector").agg(F.min("row").alias("key"), F.count(F.lit(1)).alias("copies"),
                                                   F.min("vec_id").alias("first_id")), "distinct-vectors")
    total = distinct.count()
    if not total:
        return source.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.lit(True).alias("kept"))

    sampled = F.pmod(F.xxhash64("vector", F.lit(SEED)), F.lit(1_000_000)) < int(min(1.0, FITTED_ON / total) * 1_000_000) + 1
    sample = distinct.where(sampled).select("vector").toPandas()["vector"]  # about FITTED_ON vectors
    if not len(sample):
        sample = distinct.select("vector").limit(1).toPandas()["vector"]
    points = unit_length(np.stack(sample.to_list()).astype(np.float64))
    points = points[np.lexsort(points.T)]
    half, size = points.shape[1] // 2, min(MOST_CENTROIDS, ceil(sqrt(total / PER_CELL)))
    fitted = fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)
    reach = stopping_distance(points[::max(1, len(points) // MEASURED_ON)], fitted, least_cosine, recall)
    codebooks = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = codebooks.value
        for part in pieces(batches, 500):
            flat = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            unit = unit_length(flat.astype(np.float64))
            (a, left), (b, right) = border_distances(unit[:, :half], first), border_distances(unit[:, half:], second)
            cells = a * len(second) + b
            asked = [[cell for i, j in traverse(x, y, reach) if (cell := i * len(second) + j) >= own]
                     for own, x, y in zip(cells.tolist(), left, right)]
            yield pa.record_batch([pa.array([v.astype(packed_as).tobytes() for v in flat]), part.column(1), part.column(2),
                                   pa.array(cells.astype(np.int32)), pa.array(asked, pa.list_(pa.int32()))],
                                  ["packed", "key", "copies", "cell", "asked"])

    placed = staged(distinct.select("vector", "key", "copies").mapInArrow(
        place, "packed binary, key long, copies long, cell int, asked array<int>"), "placed-vectors")
    asking = (placed.select("packed", "key", "copies", F.col("cell").alias("home"), F.explode("asked").alias("cell"))
              .select("packed", "key", "copies", "cell", (F.col("home") != F.col("cell")).alias("visits")))
    tiles = lambda table, name: table.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias(name))
    # A row for each cell of the grid, whose size is bounded by MOST_CENTROIDS.
    sizes = F.broadcast(tiles(placed, "stored_tiles").join(tiles(asking, "asking_tiles"), "cell"))
    own = lambda tiles: F.pmod(F.xxhash64("key"), F.col(tiles)).cast("int")
    every = lambda tiles: F.explode(F.sequence(F.lit(0), F.col(tiles) - 1))
    both = (placed.join(sizes, "cell").select("packed", "key", "copies", "cell", F.lit(False).alias("asks"), F.lit(False).alias("visits"),
                                             own("stored_tiles").alias("s"), every("asking_tiles").alias("a"))
            .unionAll(asking.join(sizes, "cell").select("packed", "key", "copies", "cell", F.lit(True).alias("asks"), "visits",
                                                        own("asking_tiles").alias("a"), every("stored_tiles").alias("s"))
                      .select("packed", "key", "copies", "cell", "asks", "visits", "s", "a")))

    def compare(tile: pa.Table) -> pa.Table:
        asks, visits = (np.array(tile[name].to_pylist(), bool) for name in ("asks", "visits"))
        packed, keys, copies = b"".join(tile["packed"].to_pylist()), tile["key"].to_numpy(), tile["copies"].to_numpy()
        unit = unit_length(np.frombuffer(packed, packed_as).reshape(len(keys), -1).astype(np.float64))
        found = compare_tile(unit[~asks], unit[asks], keys[~asks], keys[asks], copies[~asks].astype(np.float64),
                             copies[asks].astype(np.float64), visits[asks], least_cosine)
        return pa.table(list(map(pa.array, found)), ["key", "n", "label"])

    links = staged(both.groupBy("cell", "s", "a").applyInArrow(compare, "key long, n long, label long"), "vector-links")
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("label").alias("b"))).toDF("key", "root")
    known = staged(distinct.join(counts, "key", "left").join(roots, "key", "left").select(
        "vector", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "key").alias("root")), "known-vectors")
    groups = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = usable.select("row", "vector").join(known.join(groups, "root").select("vector", "n_links", "component_id"), "vector")
    component = F.coalesce("component_id", "vec_id")
    return source.select("row", "vec_id").join(result.drop("vector"), "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
