"""A Merkle manifest of a dataset: one hash that every row can be checked against.

Rows are leaves. For each language, runs of eight nodes become a parent until one node, the subroot,
is left; the subroots give the root in the same way. A row is checked by folding it up to the root.

A parent hashes its children one after another and keeps a copy of the hash state before each of them.
To fold a changed child it resumes that state, with the new digest and the siblings on the right; those
on the left are in the state already. States cannot leave a process, so a tree is worked on in blocks of
four levels, each in one task: first upwards, for the blocks' top nodes, then downwards, where a block
also gets the siblings above it and hashes the left ones once for all its rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import stored

#: Children of a node, and levels and nodes of a block.
FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, pos long, n long, digest string"
PATH = "subroot string, left array<string>, right array<string>"


def leaf(values: dict[str, Column]) -> Column:
    """The digest of a row: each field with its length in bytes, so that no two rows read the same."""
    texts = [values[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """nodes with `pos`, the place within their `tree` by the columns `order`, and `n`, the tree's nodes.

    Rows are sorted in ranges, and each range counts from where those before it end, so a tree may be of any size.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    rows = rows.withColumn("range", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    counts = counts.select(
        "tree", "range", "first", (F.sum("own").over(tree.orderBy("range")) - F.col("own")).alias("before"), F.sum("own").over(tree).alias("n")
    )
    return rows.join(counts, ["tree", "range"]).withColumn("pos", F.col("before") + F.col("at") - F.col("first"))


class Block:
    """Nodes of a tree next to each other, and all above them in the block, with the hash states."""

    def __init__(self, rows: list[dict]) -> None:
        level = [r["digest"].encode() for r in rows]
        goes_on = bool(rows) and rows[0]["n"] > BLOCK
        self.levels, self.states = [], []
        while len(self.levels) < LEVELS if goes_on else len(level) > 1:
            states, parents = [], []
            for a in range(0, len(level), FAN):
                state = sha256()
                for child in level[a : a + FAN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(level)
            self.states.append(states)
            level = parents
        self.top = level[0].decode()

    def siblings(self, i: int) -> Iterator[tuple[bytes, bytes]]:
        """Per level, the siblings on the left and on the right of what node i is under."""
        for level in self.levels:
            a = i - i % FAN
            yield b"".join(level[a:i]), b"".join(level[i + 1 : a + FAN])
            i //= FAN

    def fold(self, i: int, digest: bytes) -> bytes:
        """The top node as it would be with this digest in the place of node i."""
        for level, states in zip(self.levels, self.states, strict=True):
            state = states[i].copy()
            state.update(digest)
            state.update(b"".join(level[i + 1 : i - i % FAN + FAN]))
            digest = state.hexdigest().encode()
            i //= FAN
        return digest


def _rows(table: pa.Table) -> list[dict]:
    return sorted(table.to_pylist(), key=lambda r: r["pos"])


def _top(table: pa.Table) -> pa.Table:
    rows = _rows(table)
    first = rows[0]
    return pa.table(
        {"tree": [first["tree"]], "pos": [first["pos"] // BLOCK], "n": [-(-first["n"] // BLOCK)], "digest": [Block(rows).top]}
    )


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    rows, up = _rows(nodes), above.to_pylist()[0]
    block = Block(rows)
    out = []
    for i, row in enumerate(rows):
        own = [(a.decode(), b.decode()) for a, b in block.siblings(i)]
        left, right = [a for a, _ in own] + up["left"], [b for _, b in own] + up["right"]
        out.append({"tree": row["tree"], "pos": row["pos"], "subroot": up["subroot"], "left": left, "right": right})
    lists = pa.list_(pa.string())
    kinds = [("tree", pa.string()), ("pos", pa.int64()), ("subroot", pa.string()), ("left", lists), ("right", lists)]
    return pa.Table.from_pylist(out, pa.schema(kinds))


def _checked(nodes: pa.Table, above: pa.Table) -> pa.Table:
    rows, up = _rows(nodes), above.to_pylist()[0]
    block = Block(rows)
    higher = "".join(a + b for a, b in zip(up["left"], up["right"], strict=True)).encode()
    resumed = [(sha256(a.encode()), b.encode()) for a, b in zip(up["left"], up["right"], strict=True)]
    proofs, folded = [], []
    for i, row in enumerate(rows):
        proofs.append(sha256(b"".join(a + b for a, b in block.siblings(i)) + higher).hexdigest())
        digest = block.fold(i, row["given"].encode())
        for state, right in resumed:
            state = state.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        folded.append(digest.decode())
    return pa.table(
        {
            "doc_id": pa.array([r["doc_id"] for r in rows], nodes.schema.field("doc_id").type),
            "leaf": [r["digest"] for r in rows],
            "subroot": pa.array([up["subroot"]] * len(rows), pa.string()),
            "proof_sha256": proofs,
            "folded_root": folded,
        }
    )


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "block")


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, pos, n, digest), the top nodes of their blocks, and so on until each tree has one."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("n > 1").isEmpty():
        below = levels[-1].select("tree", "pos", "n", "digest")
        levels.append(stored(_in_blocks(below).applyInArrow(_top, NODES), "tree-nodes"))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the paths above the trees' top nodes to those above the blocks of the lowest level."""
    for nodes in reversed(levels[1:-1]):
        paths = _in_blocks(nodes).cogroup(above.withColumnRenamed("pos", "block").groupBy("tree", "block"))
        above = stored(paths.applyInArrow(_paths, f"tree string, pos long, {PATH}"), "tree-paths")
    return above


def manifest(docs: DataFrame, given: Column | None = None) -> DataFrame:
    """Per row: doc_id, leaf, subroot, root, proof_sha256 (hash of all siblings up to the root), folded_root
    and verified.

    `given` is the text to check against the manifest, the row's own by default. folded_root is the root
    that this text leads to, and verified tells whether it is the manifest's. Nulls count as values of their own;
    a null language comes first, as does a null doc_id. Rows that share a doc_id are ordered by their digest.
    Other columns are ignored, and an empty table gives no rows.
    """
    own = {name: F.col(name) for name in FIELDS}
    given = own["text"] if given is None else given
    # A null language sorts before every other, also before an empty one.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("lang")), F.lit("0"))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf(own).alias("digest"), leaf(own | {"text": given}).alias("given"))
    levels = grown(numbered(stored(leaves, "leaves"), "doc_id", "digest"))

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    over = numbered(subroots, "lang")
    higher = grown(over)
    top = higher[-1].first()
    if top is None:
        root = F.lit(None).cast("string")
        above = docs.sparkSession.createDataFrame([], f"tree string, pos long, {PATH}")
    else:
        root = F.lit(top["digest"])
        none = docs.sparkSession.createDataFrame([("", 0, None, [], [])], f"tree string, pos long, {PATH}")
        blocks = _descend(higher, none).withColumnRenamed("pos", "block").groupBy("tree", "block")
        paths = _in_blocks(over).cogroup(blocks).applyInArrow(_paths, f"tree string, pos long, {PATH}")
        named = over.select("pos", F.col("lang").alias("tree"), F.col("digest").alias("subroot"))
        above = stored(paths.drop("tree", "subroot").join(named, "pos").select("tree", F.lit(0).cast("long").alias("pos"), "subroot", "left", "right"), "subroot-paths")

    blocks = _descend(levels, above).withColumnRenamed("pos", "block").groupBy("tree", "block")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _in_blocks(levels[0].select("tree", "pos", "n", "doc_id", "digest", "given")).cogroup(blocks).applyInArrow(
        _checked, f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def tamper_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against their manifest, after the capitals of every third text, by a checksum of its
    doc_id, were put in lower case."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest(docs, F.when(picked, lower).otherwise(F.col("text")))
