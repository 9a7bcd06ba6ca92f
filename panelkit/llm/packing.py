"""Documents packed into as few token sequences as possible.

Only lengths matter for packing, and there are no more of them than a sequence has tokens. So the
plan is made from the number of pieces of each length, however many documents there are: first
Martello and Toth's dominance rules fix sequences that some best packing has, then the rest is
packed best-fit, longest first. Spark then deals the places of the plan out to the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import slices, utf8
from panelkit.llm.units import UnitStore, unit_bounds
from panelkit.session import stored

#: Tokens of a sequence.
LENGTH = 2048
_STORES: dict[str, UnitStore] = {}


def _token_store(path: str) -> UnitStore:
    """Token ids by unit, for a byte-level tokenizer file; one store for each worker."""
    if path not in _STORES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
            sizes[i] = len(token)  # a character stands for each byte, also in special tokens

        def work(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            whole, texts, group, held = data.tobytes(), [], [], 0
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if held and (whole[a] != 32 or b - a < 2 or not 32 < whole[a + 1] < 0xC2 or held > 50_000):
                    texts.append(b"".join(group).decode())
                    group, held = [], 0
                group.append(whole[a:b])
                held += b - a
            texts.append(b"".join(group).decode())
            ids = np.concatenate([np.array(x.ids, np.int64) for x in tokenizer.encode_batch(texts, add_special_tokens=False)])
            last = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(ends - starts), "left") + 1
            return np.diff(last, prepend=0), ids

        _STORES[path] = UnitStore(work, np.uint32)
    return _STORES[path]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32.

    A document's tokens end with id 0. Longer ones are cut so that all pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _token_store(tokenizer)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets, 1 << 22):
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts = unit_bounds(own, at) if len(own) else np.zeros(0, np.int64)
                ids, first = np.zeros(0, np.uint32), np.zeros(b - a + 1, np.int64)
                if len(own):
                    count, ids = store.find(own, starts, np.append(starts[1:], len(own)))
                    first = np.append(0, np.cumsum(count))[np.searchsorted(starts, at)]
                rows: list[tuple[int, int, int, int, int]] = []
                for row in range(b - a):
                    whole = np.append(ids[first[row] : first[row + 1]], 0).astype("<u4")
                    end, piece = (len(whole) - 1) % length + 1, 0
                    start = 0
                    while start < len(whole):
                        rows.append((a + row, piece, start, end - start, zlib.crc32(whole[start:end].tobytes())))
                        start, end, piece = end, end + length, piece + 1
                row, piece, start, size, crc = zip(*rows, strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(size, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in it, how many like it), for the number of pieces of each length."""
    left, plan = Counter({k: n for k, n in lengths.items() if n}), []

    def fix(items: tuple[int, ...], times: int) -> None:
        plan.append((items, times))
        for x in items:
            left[x] -= times
            if not left[x]:
                del left[x]

    # Dominance: with the longest item x, a partner that fills the sequence, or the longest that fits where
    # no two others do, can take the place of whatever else a packing puts beside x.
    for x in sorted(lengths, reverse=True):
        while left[x] > 0:
            room = capacity - x
            sizes = sorted(k for k, n in left.items() if n > 0 and k <= room and (k != x or n > 1))
            if not sizes:
                fix((x,), left[x])
                break
            least = 2 * sizes[0] if left[sizes[0]] > 1 + (sizes[0] == x) else sum(sizes[:2]) if len(sizes) > 1 else capacity
            y = sizes[-1]
            if y != room and least <= room:
                break
            fix((x, y), left[x] // 2 if x == y else min(left[x], left[y]))
        left += Counter()

    room_of: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(items: tuple[int, ...], times: int) -> None:
        room = capacity - sum(items)
        if times:
            if room not in room_of:
                insort(rooms, room)
            room_of.setdefault(room, []).append((items, times))

    for x in sorted(left, reverse=True):
        n = left[x]
        while n:
            at = bisect_left(rooms, x)
            room = rooms[at] if at < len(rooms) else capacity
            items, times = room_of[room].pop() if at < len(rooms) else ((), n)
            if at < len(rooms) and not room_of[room]:
                del room_of[room], rooms[at]
            each = min(room // x, n)
            full = min(times, n // each)
            put(items + (x,) * each, full)
            if items:
                put(items, times - full)
            n -= full * each
    return plan + [x for held in room_of.values() for x in held]


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """pieces with sequence_id and offset; `length` is 1 to capacity. No two pieces overlap or leave a gap."""
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = stored(pieces.groupBy("length", "_share").agg(F.count("*").alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    names = ("length", "low", "sequence", "offset")
    places: dict[str, list[int]] = {k: [] for k in names}
    given: Counter[int] = Counter()
    sequence = 0
    for items, times in plan_sequences(lengths, capacity):
        offset = 0
        for x in items:
            for k, v in zip(names, (x, given[x], sequence, offset), strict=True):
                places[k].append(v)
            given[x] += times
            offset += x
        sequence += times
    table = {k: np.array(v, np.int64) for k, v in places.items()}
    order = np.lexsort((table["low"], table["length"]))
    table = {k: v[order] for k, v in table.items()}
    keys = (table["length"] << 44) + table["low"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            columns = {c: batch.column(c) for c in batch.schema.names if c != "_rank"}
            yield pa.record_batch(columns | {"sequence_id": table["sequence"][at] + rank - table["low"][at], "offset": table["offset"][at]})

    before = counts.selectExpr("length", "_share", "sum(n) over (partition by length order by _share) - n as _before")
    ranked = pieces.join(before, ["length", "_share"]).selectExpr(
        *[f"`{c}`" for c in pieces.columns if c != "_share"],
        "_before + row_number() over (partition by length, _share order by doc_id, piece) - 1 as _rank",
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(deal, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the single token 0. Repeated rows are packed as often as they occur.
    Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, length), "token-pieces")
    return pack(pieces, length).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def sequence_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens. tokenizers: the vocabulary files' folder, TOKENIZER_DIR if not given."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
