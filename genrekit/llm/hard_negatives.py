"""Hard negatives: for an anchor and a like vector, unlike vectors that score almost as high.

Every anchor looks through all vectors by a vertical scan (de Vries et al., "Efficient k-NN search
on vertically decomposed data", 2002). The vectors are stored by dimension. An anchor reads the
dimensions in which it is largest first. What the others can still add lies between bounds that
follow from each dimension's least and greatest value, and a vector is dropped once no total within
its bounds could be in a result. The few that stay get their exact score.

Anchors and vectors are dealt into cells of bounded size, such that each anchor meets each vector
in one cell, and the best of all cells are kept. So neither side is ever held whole in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genrekit.operators.ordering import materialize

#: Vectors and anchors of a cell, about.
VECTORS_IN_CELL = 16_384
ANCHORS_IN_CELL = 2_048
#: Dimensions that an anchor reads before it drops vectors again.
DIMENSIONS_AT_ONCE = 12
#: Components beyond this count as this much.
LARGEST = 2 ** 31 - 1

_POSITIVES = "anchor_row long, anchor_id long, row long, id long, score long"
_NEGATIVES = ("anchor_row long, anchor_id long, positive_row long, positive_id long, "
              "positive_score long, row long, id long, score long")


def _integers(rows: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, each with a number of its own and its components as integers."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(1e18)), F.lit(-1e18)))
        return F.greatest(F.least(scaled, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    used = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                      & F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
    return materialize(used.select(
        F.monotonically_increasing_id().alias("_row"), F.col("vec_id").cast("long"),
        F.col("label").cast("int"), F.transform("embedding", whole).alias("parts")))


@dataclass
class _Scanned:
    """The vectors of a cell by dimension, in the order of their ids."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Scanned:
        table = table.sort_by([("vec_id", "ascending"), ("_row", "ascending")])
        return cls(table["_row"].to_numpy(), table["vec_id"].to_numpy(), table["label"].to_numpy(),
                   np.ascontiguousarray(_matrix(table, width).T))

    def __post_init__(self) -> None:
        self.least = self.columns.min(axis=1, initial=0)
        self.most = self.columns.max(axis=1, initial=0)

    def best(self, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the places and scores of the ``k`` highest scores within its ends.

        ``alive`` has the places to look at, rising. Equal scores go by place.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        scores = np.zeros(len(alive))
        for start in range(0, len(order), DIMENSIONS_AT_ONCE):
            read = order[start:start + DIMENSIONS_AT_ONCE]
            columns = self.columns[read]
            scores += anchor[read] @ (columns if len(alive) == len(self.ids) else columns[:, alive])
            low, high = scores + rest[0, start + len(read)], scores + rest[1, start + len(read)]
            kept = np.zeros(len(alive), bool)
            for least, most in windows:
                possible = (high >= least) & (low <= most)
                sure = low[(low >= least) & (high <= most)]
                if len(sure) > k:
                    possible &= high >= np.partition(sure, -k)[-k]
                kept |= possible
            alive, scores = alive[kept], scores[kept]
        found = []
        for least, most in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            first = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            found.append((alive[first], scores[first]))
        return found


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows of ``parts`` side by side; shorter ones end in zeros."""
    parts = table["parts"].combine_chunks()
    lengths = parts.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = parts.flatten().to_numpy()
    return matrix


def _width(*tables: pa.Table) -> int:
    return max(int(t["parts"].combine_chunks().value_lengths().to_numpy().max()) for t in tables)


def _in_cells(anchors: DataFrame, vectors: DataFrame, cells: tuple[int, int],
              search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(anchors, vectors)`` for every group of anchors and every group of vectors."""
    groups, slots = cells

    def search_cell(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        return search(anchors, vectors) if len(anchors) and len(vectors) else _table([], schema)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        number = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int")
        # Both sides come from one table; aliases keep Spark from taking their columns for the same.
        copied = rows.select(
            *[F.col(c).alias(c) for c in rows.columns], number.alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))
        return copied.repartition(groups * slots, "_group", "_slot").groupBy("_group", "_slot")

    return dealt(anchors, "_group", groups, "_slot", slots).cogroup(
        dealt(vectors, "_slot", slots, "_group", groups)).applyInArrow(search_cell, schema)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows for each key, numbered from 1 as ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _positives(anchors: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    width = _width(anchors, vectors)
    scanned, out = _Scanned.of(vectors, width), []
    same = {label: np.flatnonzero(scanned.labels == label) for label in np.unique(scanned.labels)}
    nobody = np.zeros(0, np.int64)
    for row, own_id, label, anchor in zip(anchors["_row"].to_pylist(), anchors["vec_id"].to_pylist(),
                                          anchors["label"].to_pylist(), _matrix(anchors, width)):
        alike = same.get(label, nobody)
        alike = alike[scanned.rows[alike] != row]
        (places, scores), = scanned.best(anchor, alike, [(-math.inf, math.inf)], k)
        out += [(row, own_id, *found) for found in zip(
            scanned.rows[places].tolist(), scanned.ids[places].tolist(), scores.tolist())]
    return _table(out, _POSITIVES)


def _negatives(anchors: pa.Table, vectors: pa.Table, k: int, percent: tuple[int, int]) -> pa.Table:
    width = _width(anchors, vectors)
    scanned, out = _Scanned.of(vectors, width), []
    other = {label: np.flatnonzero(scanned.labels != label)
             for label in np.unique(anchors["label"].to_numpy())}
    for row, own_id, label, anchor, positives in zip(
            anchors["_row"].to_pylist(), anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
            _matrix(anchors, width), anchors["positives"].to_pylist()):
        # In whole numbers, so that a score right on the edge of a window is inside it.
        windows = [(-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]
        found = scanned.best(anchor, other[label], windows, k)
        for positive, (places, scores) in zip(positives, found):
            out += [(row, own_id, positive["row"], positive["id"], positive["score"], *one) for one in zip(
                scanned.rows[places].tolist(), scanned.ids[places].tolist(), scores.tolist())]
    return _table(out, _NEGATIVES)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(",")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({name: pa.array(map(int, column), pa.int64()) for name, column in zip(names, columns)})


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    percent: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows(vec_id, label, embedding)`` are searched for each row where ``is_anchor``, a condition on
    ``vec_id`` and ``label``, holds. A component ``x`` counts as ``floor(scale * x)``, and a score is
    the inner product with the anchor; it's exact as long as it stays below 2 ** 53. Higher scores
    come first, then smaller ids. An anchor's positives are the first others of its label. For each,
    the result has the first rows of other labels that score between the two ``percent`` of the
    positive's score; a positive that scores below zero has none.

    Rows without an id, label or vector, or with a component that's null or not finite, take no part.
    A shorter vector ends in zeros. Repeated rows count one by one, so an anchor can be the positive
    of its own copy. Other columns are ignored, and empty tables give no rows.
    """
    vectors = _integers(rows, scale)
    anchors = vectors.where(is_anchor)
    size = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    cells = math.ceil(size[1] / ANCHORS_IN_CELL) or 1, math.ceil(size[0] / VECTORS_IN_CELL) or 1

    def like(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        return _positives(anchors, vectors, positives)

    def unlike(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        return _negatives(anchors, vectors, negatives, percent)

    nearest = _first(_in_cells(anchors, vectors, cells, like, _POSITIVES), ["anchor_row"], positives)
    lists = nearest.groupBy("anchor_row").agg(
        F.collect_list(F.struct("row", "id", "score")).alias("positives"))
    asked = materialize(anchors.join(lists, F.col("_row") == F.col("anchor_row")).drop("anchor_row"))
    found = _first(_in_cells(asked, vectors, cells, unlike, _NEGATIVES),
                   ["anchor_row", "positive_row"], negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
