"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows become leaves, numbered in order within their group. Every ``fan_in`` neighbours become the
digest of their joined digests until one remains, the group's subroot; the subroots become the root
in the same way. A digest is the lower-case hex SHA-256 of a text.

The tree is worked through in time-forward order. Nodes are taken by rising label, which is level
first and then place, and a priority queue hands each digest on to the parent. Then the same nodes
are taken backwards, and each hands its children their proof: the siblings of the child, followed by
its own proof. A task does this for one block of the tree at a time; between blocks, Spark's sorted
shuffle is the queue. So the work of a task is bounded, however many rows a group has.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.operators.ordering import materialize, sequential_ids

#: Leaves below a block's top node, at most.
BLOCK_LEAVES = 4096
#: Stands for the node itself among its siblings in a step of a proof.
OWN_PLACE = "*"
_LEVEL = 1 << 40
_NODES = "_group string, _place long, _nodes long, _digest string"


def digest_of_fields(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value; ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof; it's the true one only for the true leaf."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(
        F.replace(step, F.lit(OWN_PLACE), below), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof holds, from the leaf's siblings up, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN_PLACE), F.lit(""))


def _levels(nodes: int, fan_in: int, most: int) -> int:
    """How many levels lie above so many neighbours until one is left, at most ``most``."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // fan_in), levels + 1
    return levels


def _sweep(leaves: list[str], fan_in: int, levels: int) -> tuple[str, dict[int, list[str]]]:
    """The top digest over ``leaves``, and by label the children's digests of every inner node."""
    queue = [(_LEVEL + i // fan_in, i, leaf) for i, leaf in enumerate(leaves)] if levels else []
    top, children = leaves[0], {}
    while queue:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        children[label] = run
        top = sha256("".join(run).encode()).hexdigest()
        level, place = divmod(label, _LEVEL)
        if level < levels:
            heapq.heappush(queue, ((level + 1) * _LEVEL + place // fan_in, place, top))
    return top, children


def _sweep_back(leaves: int, children: dict[int, list[str]], fan_in: int,
                above: list[str]) -> list[list[str]]:
    """The proof of each leaf, where ``above`` is that of the top node."""
    if not children:
        return [above]
    proofs = {max(children): above}
    for label in reversed(children):
        own, run = proofs.pop(label), children[label]
        first = label - _LEVEL - label % _LEVEL + label % _LEVEL * fan_in
        for i in range(len(run)):
            step = "".join(run[:i]) + OWN_PLACE + "".join(run[i + 1:])
            proofs[first + i] = [step, *own]
    return [proofs[i] for i in range(leaves)]


class _Blocks:
    """A tree cut into blocks of equal height."""

    def __init__(self, fan_in: int):
        self.fan_in = fan_in
        self.most = max(1, _levels(BLOCK_LEAVES + 1, fan_in, 64) - 1)
        self.leaves = fan_in ** self.most

    def _key(self) -> Column:
        return F.expr(f"_place div {self.leaves}").alias("_block")

    def _swept(self, block: pa.Table) -> tuple[str, dict[int, list[str]]]:
        levels = _levels(block["_nodes"][0].as_py(), self.fan_in, self.most)
        return _sweep(block["_digest"].to_pylist(), self.fan_in, levels)

    def tops(self, nodes: DataFrame) -> DataFrame:
        """The top node of each block, numbered like the blocks."""
        def top(key: tuple, block: pa.Table) -> pa.Table:
            left = -(-block["_nodes"][0].as_py() // self.leaves)
            digest, _ = self._swept(block.sort_by("_place"))
            return pa.table({"_group": pa.array([key[0].as_py()], pa.string()), "_place": [key[1].as_py()],
                             "_nodes": [left], "_digest": [digest]})

        needed = nodes.select("_group", "_place", "_nodes", "_digest")
        return materialize(needed.groupBy("_group", self._key()).applyInArrow(top, _NODES))

    def climb(self, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """The nodes below each tier of blocks, and the one node left of every group."""
        tiers = []
        while True:
            tiers.append(nodes)
            nodes = self.tops(nodes)
            if not nodes.agg(F.max("_place")).first()[0]:
                return tiers, nodes

    def prove(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """``nodes`` with their proofs and with the subroot and root that ``above`` has.

        ``above(_group, _place, proof, subroot, root)`` describes the top node of each block.
        """
        def proofs(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("_place")
            found = _sweep_back(len(block), self._swept(block)[1], self.fan_in, top["proof"][0].as_py())
            block = block.append_column("proof", pa.array(found, pa.list_(pa.string())))
            for name in ("subroot", "root"):
                same = pa.array([top[name][0].as_py()] * len(block), pa.string())
                block = block.append_column(name, same)
            return block

        found = nodes.select("*").withColumns({
            "proof": F.array().cast("array<string>"), "subroot": F.lit(""), "root": F.lit("")})
        tops = above.select("_group", F.col("_place").alias("_block"), "proof", "subroot", "root")
        return nodes.groupBy("_group", self._key()).cogroup(tops.groupBy("_group", "_block")).applyInArrow(
            proofs, found.schema)


def build_manifest(rows: DataFrame, leaf_col: str, group_col: str, order_cols: list[str],
                   fan_in: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row; columns of these names are replaced.

    ``leaf_col`` holds the row's digest. The leaves of a group are ordered by ``order_cols`` and
    then by digest, the groups by ``group_col``, nulls first; null is a group of its own. Rows that
    are equal get leaves of their own, side by side. A proof is a list of steps from the leaf up, each
    the joined digests of siblings with ``*`` in place of the node itself; see ``fold``. An empty
    table stays empty. Pass only the columns that are needed, since all of them are shuffled.
    """
    rows = rows.drop("subroot", "root", "proof")
    blocks = _Blocks(fan_in)
    # A prefix keeps the order of groups and sets null apart from every text.
    named = rows.withColumns({
        "_group": F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")),
        "_digest": F.col(leaf_col)})
    placed = materialize(sequential_ids(named, [*order_cols, "_digest"], "_place", ["_group"]))
    sizes = placed.groupBy("_group").agg(F.count("*").alias("_nodes"))
    tiers, subroots = blocks.climb(placed.join(sizes, "_group"))
    groups = materialize(sequential_ids(subroots.select("_group", "_digest"), ["_group"], "_place"))
    upper = groups.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_place",
                          F.lit(groups.count()).cast("long").alias("_nodes"), "_digest")
    upper_tiers, root = blocks.climb(upper)
    proven = root.select("_group", "_place", F.array().cast("array<string>").alias("proof"),
                         F.lit("").alias("subroot"), F.col("_digest").alias("root"))
    for nodes in reversed(upper_tiers):
        proven = blocks.prove(nodes, proven)
    proven = proven.select(F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_place"),
                           "proof", F.col("_digest").alias("subroot"), "root")
    for nodes in reversed(tiers):
        proven = blocks.prove(nodes, proven)
    return proven.select(*rows.columns, "subroot", "root", "proof")
