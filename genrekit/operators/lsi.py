"""Latent semantic indexing: truncated SVD of the document-by-token TF-IDF matrix.

``A`` (documents x tokens, not centred) is factored as ``A ~ U S V^T`` with ``k`` topics,
``k`` capped at the numeric rank. The basis ``V`` comes from a block Lanczos method (Golub &
Underwood 1977): starting from random combinations of documents, a block of vectors is multiplied by
``A^T A`` in each pass, and the singular values are read off the span of all blocks so far, until the
wanted ones settle.

``A`` is stored sparsely, in blocks of documents with about ``BLOCK_ENTRIES`` entries each. In a pass,
a block of vectors goes to every task, which returns one sum over all its documents, so the data moved
does not grow with their number. With many tokens, this is done for a few vectors at a time, of up to
``SHARED_BYTES`` together. If not even ``LEAST_COLUMNS`` of them fit, vectors stay in a table by token:
each block of documents gets only the rows of its own tokens and sends as many back.

Topic features are ``x V`` (not divided by the singular values); each topic is flipped so
that its largest absolute loading is positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrekit.functions.slices import in_slices
from genrekit.operators.ordering import materialize

TOPICS = 50
#: Vectors of a block beyond the wanted topics; more of them save passes.
OVERSAMPLE = 100
#: Directions shorter than this share of the longest count as zero (numeric rank).
RANK_TOL = 1e-6
#: The fit ends when no wanted singular value moves by more than this share in a pass.
SIGMA_TOL = 1e-5
MAX_PASSES = 40
BROADCAST_LIMIT_BYTES = 512 * 1024 * 1024
#: A matrix with a row per token goes whole to every task up to this size.
SHARED_BYTES = 100_000_000
#: A matrix is worked on by parts of its columns if so many fit into ``SHARED_BYTES``.
LEAST_COLUMNS = 10
SEED = 42
#: Entries of a block of documents, about.
BLOCK_ENTRIES = 250_000
#: Entries that are multiplied at once; their rows of a block of vectors fit into a core's cache.
ENTRIES_AT_ONCE = 1_024
#: Tokens whose partial rows are added up together.
TOKENS_AT_ONCE = 2_048
#: Partial products of vectors are added up in so many tasks, then by the driver.
REDUCERS = 8

_BLOCKS = "block long, docs binary, places binary, weights binary, tokens array<int>"
#: A row of a matrix with a row per token, as packed doubles.
ROWS = "token_id int, data binary"
BASIS = "token_id int, loadings array<double>"


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for neighbouring entries of a document, so that its id isn't sorted and sent with each."""
    for batch in batches:
        if not len(batch):
            continue
        docs = batch["doc"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.flatnonzero(np.diff(docs, prepend=-1))
        ends = [*starts[1:], len(docs)]
        tokens, weights = batch["token_id"].to_numpy(), batch["weight"].to_numpy()
        yield pa.RecordBatch.from_pydict({
            "doc": batch["doc"].take(pa.array(starts)),
            "tokens": [tokens[start:end].tobytes() for start, end in zip(starts, ends)],
            "weights": [weights[start:end].tobytes() for start, end in zip(starts, ends)]})


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers, which are at least -1, in as few bytes as hold them all."""
    return numbers.astype(np.min_scalar_type(-1 - int(numbers.max())))


def _pack(weights: DataFrame) -> DataFrame:
    """The entries of ``A`` by blocks of documents; ``places`` point into a block's ``tokens``."""
    entries = weights.where("weight != 0").select(
        F.col("doc_id").cast("string").alias("doc"), F.col("token_id").cast("int"),
        F.col("weight").cast("double"))
    blocks = math.ceil(entries.count() / BLOCK_ENTRIES) or 1

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        held = rows["tokens"].to_pylist()
        docs = np.repeat(pd.factorize(rows["doc"].to_pandas())[0], [len(ids) // 4 for ids in held])
        tokens, places = np.unique(np.frombuffer(b"".join(held), np.int32), return_inverse=True)
        order = np.argsort(docs, kind="stable")
        values = np.frombuffer(b"".join(rows["weights"].to_pylist()))
        packed = (_small(docs[order]), _small(places[order]), values[order])
        return pa.table({"block": [key[0].as_py()],
                         **{name: [array.tobytes()] for name, array in zip(("docs", "places", "weights"), packed)},
                         "tokens": pa.array([tokens], pa.list_(pa.int32()))})

    block = F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block")
    pieces = entries.mapInArrow(_by_document, "doc string, tokens binary, weights binary")
    return materialize(pieces.groupBy(block).applyInArrow(pack, _BLOCKS))


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A matrix from its packed rows."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _table(tokens: np.ndarray, matrix: np.ndarray) -> dict[str, pa.Array]:
    packed = np.ascontiguousarray(matrix, float)
    return {"token_id": pa.array(tokens, pa.int32()),
            "data": pa.array([row.tobytes() for row in packed], pa.binary())}


def _times(to: np.ndarray, of: np.ndarray, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Adds ``weights * matrix[of]`` up by ``to``, which rises from 0."""
    out = np.zeros((int(to[-1]) + 1, matrix.shape[1]))
    for start in range(0, len(to), ENTRIES_AT_ONCE):
        part = slice(start, start + ENTRIES_AT_ONCE)
        first = np.flatnonzero(np.diff(to[part], prepend=-1))
        out[to[part][first]] += np.add.reduceat(weights[part, None] * matrix[of[part]], first)
    return out


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each token's rows, for one range of tokens."""
    total, seen = None, np.zeros(TOKENS_AT_ONCE, bool)
    for batch in batches:
        places, rows = batch["token_id"].to_numpy() % TOKENS_AT_ONCE, _rows(batch["data"])
        if total is None:
            total = np.zeros((TOKENS_AT_ONCE, rows.shape[1]))
        np.add.at(total, places, rows)
        seen[places] = True
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict(_table(key[0].as_py() * TOKENS_AT_ONCE + used, total[used]))


def _by_token(parts: DataFrame) -> DataFrame:
    return parts.groupBy(F.expr(f"token_id div {TOKENS_AT_ONCE}")).applyInArrow(_add_up, ROWS)


def _summed(blocks: DataFrame, size: int, width: int, rows_of: Callable[[dict], np.ndarray]) -> DataFrame:
    """Adds up ``rows_of(block)``, which has a row for each of the block's tokens, by token.

    Token ids are below ``size``. Each task adds up its own blocks first.
    """
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((size, width)), np.zeros(size, bool)
        for block in _each(batches):
            total[block["tokens"]] += rows_of(block)
            seen[block["tokens"]] = True
        used = np.flatnonzero(seen)
        for start in range(0, len(used), TOKENS_AT_ONCE):
            part = used[start:start + TOKENS_AT_ONCE]
            yield pa.RecordBatch.from_pydict(_table(part, total[part]))

    tasks = blocks.sparkSession.sparkContext.defaultParallelism
    return materialize(_by_token(blocks.coalesce(tasks).mapInArrow(together, ROWS)))


def _parts(size: int, width: int) -> list[slice]:
    """The columns of a matrix in parts that fit into every task; none if these would be too narrow."""
    most = min(SHARED_BYTES, BROADCAST_LIMIT_BYTES) // (8 * size)
    if most < min(width, LEAST_COLUMNS):
        return []
    step = math.ceil(width / math.ceil(width / most))
    return [slice(start, min(start + step, width)) for start in range(0, width, step)]


def _side_by_side(first: DataFrame, others: list[DataFrame], size: int, width: int) -> DataFrame:
    """One matrix of the columns of all, stored. The ``others`` have ``width`` columns together."""
    for place, other in enumerate(others):
        other = other.withColumnRenamed("data", f"data{place}")
        if size * width * 8 <= BROADCAST_LIMIT_BYTES:
            # Else the first matrix would move, too.
            other = F.broadcast(other)
        first = first.join(other, "token_id")
    return materialize(first.select(
        "token_id", F.concat("data", *[f"data{place}" for place in range(len(others))]).alias("data")))


def _fits(size: int, width: int) -> bool:
    return size * width * 8 <= min(SHARED_BYTES, BROADCAST_LIMIT_BYTES)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in in_slices(batch, 1):
            yield from row.to_pylist()


def _start(blocks: DataFrame, size: int, width: int, seed: int) -> DataFrame:
    """Random combinations of documents, which leave unused tokens without loadings."""
    def combine(block: dict, part: slice = slice(None)) -> np.ndarray:
        docs, places, weights = _entries(block)
        random = np.random.default_rng([seed, block["block"]])
        order = np.argsort(places, kind="stable")
        return _times(places[order], docs[order], weights[order],
                      random.standard_normal((int(docs[-1]) + 1, width))[:, part])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each(batches):
            yield pa.RecordBatch.from_pydict(_table(block["tokens"], combine(block)))

    parts = _parts(size, width)
    if not parts:
        return materialize(_by_token(blocks.mapInArrow(single, ROWS)))
    first, *others = (_summed(blocks, size, part.stop - part.start, partial(combine, part=part))
                      for part in parts)
    return _side_by_side(first, others, size, width) if others else first


def _entries(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weights = np.frombuffer(block["weights"])
    docs, places = (np.frombuffer(block[name], f"i{len(block[name]) // len(weights)}") for name in ("docs", "places"))
    return docs, places, weights


def _turned(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
    """Each row times ``turn``."""
    def times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(
                    _table(batch["token_id"].to_numpy(), _rows(batch["data"]) @ turn))

    return vectors.mapInArrow(times, ROWS)


def _product(block: dict, rows: np.ndarray) -> np.ndarray:
    """The block's part of ``A^T A`` times a matrix, of which ``rows`` has those of the block's tokens."""
    docs, places, weights = _entries(block)
    by_doc = _times(docs, places, weights, rows)
    turn = np.argsort(places, kind="stable")
    return _times(places[turn], docs[turn], weights[turn], by_doc)


def _shared(table: DataFrame, size: int, column: str) -> Broadcast[np.ndarray]:
    """Sends the rows of a matrix to every task, in the order of the token ids, which are below ``size``."""
    found = table.select("token_id", column).toArrow()
    rows = _rows(found[column])
    matrix = np.zeros((size, rows.shape[1]))
    matrix[found["token_id"].to_numpy()] = rows
    return table.sparkSession.sparkContext.broadcast(matrix)


def _with_image(blocks: DataFrame, vectors: DataFrame, turn: np.ndarray, size: int) -> DataFrame:
    """``vectors``, and beside them ``A^T A`` times ``vectors`` times ``turn``."""
    width = turn.shape[1]
    images = []
    for part in _parts(size, width):
        shared = _shared(_turned(vectors, turn[:, part]), size, "data")
        images.append(_summed(blocks, size, part.stop - part.start,
                                   lambda block, shared=shared: _product(block, shared.value[block["tokens"]])))
        shared.destroy()
    if images:
        return _side_by_side(vectors, images, size, width)

    def product(entries: pa.Table, rows: pa.Table) -> pa.Table:
        tokens = rows["token_id"].to_numpy()
        order = np.argsort(tokens)
        return pa.table(_table(tokens[order], _product(entries.to_pylist()[0], _rows(rows["data"])[order])))

    needed = blocks.select(F.col("block").alias("of"), F.explode("tokens").alias("token_id"))
    sent = needed.join(_turned(vectors, turn), "token_id").groupBy("of")
    image = _by_token(blocks.groupBy("block").cogroup(sent).applyInArrow(product, ROWS))
    return _side_by_side(vectors, [image], size, width)


def inner_products(vectors: DataFrame, last: int) -> np.ndarray:
    """The inner products of all columns of ``vectors`` with its ``last`` ones."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = _rows(batch["data"])
                total = total + rows.T @ rows[:, -last:]
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"data": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (np.frombuffer(data) for batch in batches for data in batch["data"].to_pylist())
        total = sum(parts, np.zeros(1))
        if len(total) > 1 or total[0]:
            yield pa.RecordBatch.from_pydict({"data": [total.tobytes()]})

    sums = vectors.mapInArrow(add, "data binary").repartition(REDUCERS).mapInArrow(merge, "data binary")
    return sum(np.frombuffer(row["data"]) for row in sums.collect()).reshape(-1, last)


def _orthonormal(vectors: np.ndarray, products: np.ndarray, shortest: float) -> np.ndarray:
    """An orthonormal basis of some combinations of columns with inner ``products``."""
    size, turn = np.linalg.eigh(vectors.T @ products @ vectors)
    kept = size > shortest ** 2
    return vectors @ turn[:, kept] / np.sqrt(size[kept])


def fit(weights: DataFrame, k: int = TOPICS, seed: int = SEED, oversample: int = OVERSAMPLE,
        max_passes: int = MAX_PASSES) -> tuple[DataFrame, np.ndarray]:
    """Fit the topics of ``weights(doc_id, token_id, weight)``.

    Returns ``(basis, sigma)``: a table ``(token_id, loadings)`` of the tokens with loadings, and
    the singular values, at most ``k`` and no more than the matrix's numeric rank. Raises
    ``RuntimeError`` if the values haven't settled after ``max_passes``.
    """
    blocks = _pack(weights)
    if blocks.isEmpty():
        return weights.sparkSession.createDataFrame([], BASIS), np.zeros(0)
    width = k + oversample
    # All vectors so far, side by side: the start, then the image of each orthonormal block. The
    # blocks themselves are only kept as combinations of these, in ``basis``.
    size = 1 + blocks.agg(F.max(F.array_max("tokens"))).first()[0]
    vectors = _start(blocks, size, width, seed)
    products = inner_products(vectors, width)
    longest = math.sqrt(np.linalg.eigvalsh(products)[-1])
    basis = block = _orthonormal(np.eye(width), products, RANK_TOL * longest)
    before = np.zeros(0)
    for _ in range(max_passes):
        vectors = _with_image(blocks, vectors, block, size)
        new = block.shape[1]
        side = inner_products(vectors, new)
        products = np.block([[products, side[:-new]], [side[:-new].T, side[-new:]]])
        basis = np.vstack([basis, np.zeros((new, basis.shape[1]))])
        # The images follow the start, so they are the last columns, one for each of the basis.
        projected = basis.T @ products[:, -basis.shape[1]:]
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1][:k], turn[:, ::-1][:, :k]
        real = values > values[0] * RANK_TOL ** 2
        sigma = np.sqrt(values[real])
        block = np.eye(len(products))[:, -new:]
        for _ in range(2):
            block = block - basis @ (basis.T @ products @ block)
        block = _orthonormal(block, products, RANK_TOL * values[0])
        settled = len(sigma) == len(before) and np.all(np.abs(sigma - before) <= SIGMA_TOL * sigma)
        if settled or not block.shape[1]:
            return _basis(vectors, basis @ turn[:, real]), sigma
        before, basis = sigma, np.hstack([basis, block])
    raise RuntimeError(f"The singular values have not settled after {max_passes} passes.")


def _basis(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
    """``(token_id, loadings)`` of the vectors times ``turn``, each topic's largest absolute loading
    positive."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({
                    "token_id": batch["token_id"],
                    "loadings": pa.array(list(_rows(batch["data"]) @ turn), pa.list_(pa.float64()))})

    basis = materialize(vectors.mapInArrow(rows, BASIS))
    pivots = basis.select(F.posexplode("loadings").alias("topic", "value")).groupBy("topic").agg(
        F.max_by("value", F.struct(F.abs("value"), "value")).alias("pivot")).orderBy("topic").collect()
    signs = F.array(*[F.lit(math.copysign(1.0, r["pivot"])) for r in pivots])
    return basis.select(
        "token_id", F.zip_with("loadings", signs, lambda value, sign: value * sign).alias("loadings"))


def spectrum_table(spark, sigma: np.ndarray, frobenius_sq: float) -> DataFrame:
    rows = [
        (int(j), float(s), float(s * s / frobenius_sq) if frobenius_sq > 0 else 0.0)
        for j, s in enumerate(sigma)
    ]
    return spark.createDataFrame(rows, "topic int, sigma double, energy double")


def _partial_features(weights: DataFrame, basis: DataFrame, size: int, k: int, id_cols: list[str]) -> DataFrame:
    """``(*id_cols, v)``: the sums of ``x V`` over entries of a row that lie together."""
    found = basis.select("token_id", "loadings").toArrow()
    tokens = found["token_id"].to_numpy()
    matrix, known = np.zeros((size, k)), np.zeros(size, bool)
    matrix[tokens] = np.array(found["loadings"].to_pylist()).reshape(-1, k)
    known[tokens] = True
    shared = weights.sparkSession.sparkContext.broadcast((matrix, known))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, known = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(known[batch["token_id"].to_numpy()]))
            if not len(batch):
                continue
            first = np.zeros(len(batch), bool)
            first[0] = True
            for name in id_cols:
                codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
                first[1:] |= codes[1:] != codes[:-1]
            starts = np.flatnonzero(first)
            sums = np.add.reduceat(
                batch["weight"].to_numpy()[:, None] * matrix[batch["token_id"].to_numpy()], starts)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name].take(pa.array(starts)) for name in id_cols),
                 pa.array(list(sums), pa.list_(pa.float64()))], [*id_cols, "v"])

    entries = weights.select(*id_cols, F.col("token_id").cast("int"), F.col("weight").cast("double")).where(
        F.col("token_id").between(0, size - 1) & F.col("weight").isNotNull())
    schema = T.StructType([*entries.select(*id_cols).schema, T.StructField("v", T.ArrayType(T.DoubleType()))])
    return entries.mapInArrow(add, schema)


def project(weights: DataFrame, basis: DataFrame, k: int, id_cols: list[str],
            rows: DataFrame | None = None) -> DataFrame:
    """``(*id_cols, features)`` = ``x V`` per row.

    With ``rows``, every row of it gets features, zeros when it has no weights.
    A basis of up to ``SHARED_BYTES`` goes to every task, which adds up neighbouring entries of a row
    before anything moves. A larger one is joined on token_id, up to ``BROADCAST_LIMIT_BYTES`` by a
    broadcast and else by a shuffle.
    """
    zeros = F.array_repeat(F.lit(0.0), k)
    size = 1 + (basis.agg(F.max("token_id")).first()[0] or 0)
    if k and _fits(size, k):
        scaled = _partial_features(weights, basis, size, k, id_cols)
    else:
        if basis.count() * max(k, 1) * 8 <= BROADCAST_LIMIT_BYTES:
            basis = F.broadcast(basis)
        scaled = weights.join(basis, "token_id").select(
            *id_cols, F.transform("loadings", lambda x: x * F.col("weight")).alias("v"))
    # A partial (map-side combined) vector sum per row: no row's entries are ever gathered.
    summed = scaled.groupBy(*id_cols).agg(
        vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("features")
    )
    if rows is None:
        return summed
    return rows.select(*id_cols).join(summed, id_cols, "left").select(
        *id_cols, F.coalesce(F.col("features"), zeros).alias("features")
    )


def frobenius_sq(weights: DataFrame) -> float:
    row = weights.agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).first()
    return float(row["s"] or 0.0)
