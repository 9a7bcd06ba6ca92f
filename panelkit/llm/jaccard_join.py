"""Documents linked by the Jaccard similarity of their word shingles, found by parity sketches.

A document's sketch is a bit string in which every shingle flips one bit, so the Hamming
distance of two sketches is never larger than the number of shingles that only one of the two
documents has. A similarity of t bounds that number by (1-t)/(1+t) of both sizes together.

* Pigeonhole: documents so similar share a shingle among the first few of each, in any common
  order. Frequent shingles come last in that order, and of the groups that share a shingle
  each document leaves out the largest that it can spare, so passages that many documents share
  bring few candidates. Only shingles found in two different documents go on.
* Sketches: documents of a size band that share such a shingle are compared by their sketches,
  in blocks, where a pair too far apart ends. A band's sketches have four to eight bits for each shingle,
  so two long documents with one passage in common are as far apart there as two short ones.
* Verification: what is left is compared by all its shingles.

Documents with the same shingles are one node from the start. Candidates come in two passes:
first each document's nearest neighbours, then only pairs that are still in different
components, so a large group of near copies costs links in proportion to its size.

Sketches within groups have a greatest width; pairs of longer documents that pass are compared
again by wider ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.text import mix, runs, slices, utf8, words
from panelkit.session import stored

U64 = np.uint64
#: Bits of the narrowest and the widest sketch within groups, as powers of two. A document is in the band
#: of its set size's bit length plus two, between these.
BANDS = 9, 16
#: A shingle is frequent if it makes up more than this share of all; so many can be, at most.
FREQUENT = 1 << 18
#: Each document gives one in SPARE of its shingles more than it must, and leaves out its largest groups for them.
SPARE = 20
#: Documents that share a shingle are compared in blocks of about so many.
BLOCK = 8192


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for a, b in slices(offsets):
            at = offsets[a : b + 1] - offsets[a]
            yield batch.slice(a, b - a), *runs(*words(data[offsets[a] : offsets[b]], at, lower=True), size)


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that make up more than 1/FREQUENT of all, ascending, and their counts.

    Such a shingle has that share of at least one batch, so each batch reports only those.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, hashes, _ in _shingles(batches, size):
            held.append(hashes)
            n += len(hashes)
            if n >= 1 << 22:
                yield report(held, n)
                held, n = [], 0
        if n:
            yield report(held, n)

    def report(held: list[np.ndarray], n: int) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        often = times >= max(2, n // FREQUENT)
        found = np.append(found[often].view(np.int64), 0)
        times = np.append(times[often], 0)
        total = np.zeros(len(found), np.int64)
        total[-1] = n
        return pa.record_batch({"h": found, "times": times, "total": total})

    counts = stored(docs.select("text").mapInArrow(count, "h long, times long, total long"), "shingle-counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = (
        counts.groupBy("h").agg(F.sum("times").alias("times")).where(F.col("times") > max(1, total // FREQUENT))
        .toPandas()
    )
    hashes = rows["h"].to_numpy(np.int64).view(U64)
    order = np.argsort(hashes)
    return hashes[order], rows["times"].to_numpy(np.int64)[order]


def _key(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    total = shingles.sum(dtype=U64) + mix(shingles).sum(dtype=U64) * U64(3) + U64(len(shingles))
    return int(mix(np.array([total], U64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray, width: int) -> bytes:
    bits = np.bincount((shingles >> U64(32)).astype(np.int64) % width, minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _band(n: int) -> int:
    return min(max(BANDS[0], n.bit_length() + 2), BANDS[1])


def _band_of(n: str) -> str:
    """_band in SQL."""
    return f"least(greatest({BANDS[0]}, length(bin({n})) + 2), {BANDS[1]})"


def _width(n: int) -> int:
    """Bits of the wide sketch of n shingles: a power of two, 4 to 8 for each."""
    return 4 << n.bit_length()


def _folded(sketches: list[bytes], band: int) -> np.ndarray:
    """Sketches of this band or higher ones as rows of this band's width, halves laid over each other."""
    size = (1 << band) // 64
    out = np.empty((len(sketches), size), U64)
    widths = np.array([len(x) // 8 for x in sketches])
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        own = np.frombuffer(b"".join([sketches[i] for i in at.tolist()]), U64)
        out[at] = np.bitwise_xor.reduce(own.reshape(len(at), width // size, size), axis=1)
    return out


def _distance(x: bytes, y: bytes) -> int:
    """Hamming distance of two wide sketches. Halves laid over each other make the next band's sketch."""
    x, y = np.frombuffer(x, U64), np.frombuffer(y, U64)
    while len(x) != len(y):
        if len(x) > len(y):
            x, y = y, x
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, n (set size), key (the set's hash), sketch, wide, first (its first shingles).

    A task gives the last three only once for each key, with a row that has a doc_id. Only sets too large for
    the widest band have a wide sketch.
    """
    frequent, times = frequent_shingles(docs, size)
    level = np.log2(np.append(times, 1)).astype(np.int64)
    frequent = np.append(frequent, U64(2**64 - 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch, hashes, offsets in _shingles(batches, size):
            n, keys, sketches, wides, firsts = [], [], [], [], []
            named = batch.column("doc_id").is_valid().to_pylist()
            for a, b, has_id in zip(offsets[:-1].tolist(), offsets[1:].tolist(), named, strict=True):
                own = np.unique(hashes[a:b])
                key = _key(own)
                n.append(len(own))
                keys.append(key)
                if key in given or not len(own) or not has_id:
                    sketches.append(None)
                    wides.append(None)
                    firsts.append(None)
                    continue
                if len(given) < 1 << 20:
                    given.add(key)
                at = np.searchsorted(frequent, own)
                at[at == len(frequent)] = 0
                often = np.where(frequent[at] == own, level[at] + 1, 0)
                share = len(own) - -(-percent * len(own) // 100) + 1 + len(own) // SPARE
                rare = own[often == 0]
                if len(rare) < share:
                    rare = own[np.lexsort((own, often))]
                sketches.append(_sketch(own, 1 << _band(len(own))))
                wides.append(_sketch(own, _width(len(own))) if _width(len(own)) > 1 << BANDS[1] else None)
                firsts.append(rare[:share].view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n": pa.array(n, pa.int64()),
                    "key": pa.array(keys, pa.int64()),
                    "sketch": pa.array(sketches, pa.binary()),
                    "wide": pa.array(wides, pa.binary()),
                    "first": pa.array(firsts, pa.list_(pa.int64())),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sets, f"doc_id {kind}, n long, key long, sketch binary, wide binary, first array<long>"
    )


def near_pairs(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of keys in one group whose sketches allow the similarity.

    members: as _members gives them; pairs of one label are left out, and each pair meets in the band of its
    smaller set. With nearest, each row brings only its closest partner.
    """
    columns = "sig", "cell", "part", "n", "key", "label", "own"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, band = None, 0
        for batch in batches:
            bands = batch.column("band").to_numpy()
            edges = np.flatnonzero(np.diff(bands, prepend=-1, append=-1)).tolist()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(a, b - a)
                rows = {c: part.column(c).to_numpy(zero_copy_only=False) for c in columns}
                rows["sketch"] = _folded(part.column("sketch").to_pylist(), int(bands[a]))
                old = 0
                if held is not None and band == bands[a]:
                    old = len(held["n"])
                    rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
                band = bands[a]
                yield from pairs(rows, old, int(band))
                last = (rows["sig"] == rows["sig"][-1]) & (rows["cell"] == rows["cell"][-1])
                last &= 100 * rows["n"] >= percent * rows["n"][-1]
                held = {c: v[last] for c, v in rows.items()}

    def pairs(rows: dict[str, np.ndarray], old: int, band: int) -> Iterator[pa.RecordBatch]:
        """Each row from `old` on with the rows before it, one distance in the table after another."""
        later = np.arange(max(old, 1), len(rows["n"]))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # Of a large group's pairs only the best one of each row is held.
        least = np.full(len(rows["n"]), (1 << band) + 1)
        partner = np.zeros(len(rows["n"]), np.int64)
        step = 1
        while len(later):
            later = later[later >= step]
            early = later - step
            open_ = (rows["sig"][later] == rows["sig"][early]) & (rows["cell"][later] == rows["cell"][early])
            open_ &= 100 * rows["n"][early] >= percent * rows["n"][later]
            later, early = later[open_], early[open_]
            fit = (rows["own"][early] == band) & (rows["label"][later] != rows["label"][early]) & (
                (rows["part"][later] != rows["part"][early]) | (rows["cell"][later] % 2 == 0)
            )
            x, y = later[fit], early[fit]
            far = np.bitwise_count(rows["sketch"][x] ^ rows["sketch"][y]).sum(1, dtype=np.int64)
            near = (100 + percent) * far <= (100 - percent) * (rows["n"][x] + rows["n"][y])
            if nearest:
                near &= far < least[x]
                least[x[near]] = far[near]
                partner[x[near]] = y[near]
            elif near.any():
                found.append((x[near], y[near]))
            step += 1
        if nearest:
            x = np.flatnonzero(least <= 1 << band)
            found = [(x, partner[x])] if len(x) else []
        if found:
            x, y = (np.concatenate(v) for v in zip(*found, strict=True))
            a, b = rows["key"][x], rows["key"][y]
            two = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            yield pa.record_batch({"a": two[:, 0], "b": two[:, 1]})

    return members.mapInArrow(compare, "a long, b long").distinct()


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have the similarity; where both have wide sketches, these go first."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, n = (batch.column(c).to_pylist() for c in ("x", "y", "n"))
            fit = [m is None or (100 + percent) * _distance(*v) <= (100 - percent) * m for *v, m in zip(x, y, n, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, offsets in _shingles(batches, size):
            own = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found = pa.record_batch({"key": batch.column("key"), "shingles": pa.array([x.tobytes() for x in own], pa.binary())})
            # A repeated doc_id can bring another text along.
            yield found.filter(pc.equal(found.column("key"), pa.array([_key(x) for x in own], pa.int64())))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                right.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(right, pa.bool_()))

    wide = nodes.where("wide is not null")
    pairs = stored(
        pairs.join(wide.select(F.col("key").alias("a"), F.col("wide").alias("x"), F.col("n").alias("m")), "a", "left")
        .join(wide.select(F.col("key").alias("b"), F.col("wide").alias("y"), "n"), "b", "left")
        .select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("n"))
        .mapInArrow(near, "a long, b long"), "near-pairs",
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = stored(wanted.join(nodes.select("key", "doc_id"), "key"), "compared-documents")
    texts = docs.join(wanted, "doc_id").select("key", "text").mapInArrow(sets, "key long, shingles binary")
    texts = stored(texts.dropDuplicates(["key"]), "compared-sets")
    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(verify, "a long, b long")
    )


def _members(shared: DataFrame, nodes: DataFrame, labels: DataFrame | None, percent: int) -> DataFrame:
    """The rows that near_pairs compares: each document once for each cell of its groups and each size band
    that its partners of the same size or less can be in."""
    own = shared.join(nodes.select("key", "n", "sketch"), "key")
    if labels is None:
        own = own.withColumn("label", F.col("key"))
    else:
        own = own.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    # Of a large group, every two blocks meet in a cell; an even cell holds a single block.
    own = own.withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn("part", F.pmod(F.xxhash64("key"), "blocks"))
    own = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = (F.least("part", "other") * F.col("blocks") + F.greatest("part", "other")) * 2 + (F.col("part") != F.col("other")).cast("long")
    own = own.withColumn("cell", F.when(F.col("blocks") == 1, 0).otherwise(cell))
    lowest = _band_of(f"ceil({percent} * n / 100)")
    own = own.selectExpr(
        "sig", "cell", "part", "n", "key", "sketch", "label", f"{_band_of('n')} own", f"explode(sequence({lowest}, {_band_of('n')})) band"
    )
    return own.repartition("sig", "cell", "band").sortWithinPartitions("band", "sig", "cell", "n", "key")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Words are runs of characters other than space and \\x09-\\x0D, with A-Z in lower case; a
    document's set is its distinct runs of `size` words, or its whole sequence if it has fewer.
    Two documents are linked when their sets share at least `percent` in 100 of their union.
    component_id is the least doc_id that links lead to. Null, empty and blank texts have an empty
    set and stand alone. Repeated rows are kept. A row without doc_id links with nothing but equal
    sets. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(shingle_sets(docs, size, percent), "shingle-sets")
    nodes = stored(
        sets.where("sketch is not null and doc_id is not null").groupBy("key", "n")
        .agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch"), F.min("wide").alias("wide")), "shingle-nodes",
    )
    rows = sets.where(F.col("first").isNotNull()).select(F.explode("first").alias("sig"), "key")
    # Near copies share many shingles. Groups with the same members become one: their name is a hash of the members.
    group = "over (partition by sig)"
    shared = rows.selectExpr(
        "key", f"min(key) {group} low", f"max(key) {group} high", f"count(*) {group} size",
        f"sum(shiftrightunsigned(xxhash64(key), 24)) {group} upper", f"sum(xxhash64(key) & 1099511627775) {group} lower",
    )
    shared = shared.where("low < high").selectExpr("xxhash64(low, high, size, upper, lower) sig", "key", "size")
    shared = shared.groupBy("sig", "key", "size").agg(F.count("*").alias("weight")).join(nodes.select("key", "n"), "key")
    # Similar documents share more than `spare` of these shingles. So the smallest group that both are in
    # stays, although each leaves out its largest ones as long as they hold no more than that.
    spare = f"floor(ceil({percent} * n / 100) / {SPARE})"
    gone = "sum(weight) over (partition by key order by size desc, sig rows unbounded preceding)"
    shared = shared.selectExpr("sig", "key", "size", f"{gone} > {spare} kept").where("kept").drop("kept")
    shared = stored(shared, "shared-shingles")

    first = stored(near_pairs(_members(shared, nodes, None, percent), percent, nearest=True), "nearest-pairs")
    links = stored(_links(docs, nodes, first, size, percent), "links")
    rest = near_pairs(_members(shared, nodes, components(links), percent), percent, nearest=False)
    rest = stored(rest.join(first, ["a", "b"], "left_anti"), "other-pairs")
    links = links.union(_links(docs, nodes, rest, size, percent))
    found = stored(components(stored(links, "all-links")), "components")
    labelled = sets.select("doc_id", "n", "key").join(found.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "key"))
    least = labelled.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: five-word shingles, a similarity of 0.8 or more."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
