"""Pack tokenised documents into as few fixed-size sequences as possible.

Documents are cut into pieces that fit a sequence.  How pieces combine depends
on their lengths only, so the packing is planned on the table of how many
pieces there are of each length, which never has more rows than a sequence has
tokens.  Lengths are taken from the longest down:

1. Reduction: a piece joins one partner for good where that provably loses
   nothing: no other piece fits, the best partner fills the sequence, no two
   pieces fit beside it, or the best partner is at least as long as any two
   that would fit.  This fixes most of the instance.
2. What is left goes where it leaves the least room (best fit).

The plan is a short list of runs: "pieces a to b of length n take sequences s
onwards at offset o".  Pieces are numbered per length within their task, and
with the runs each finds its own place; no piece passes through the driver.

Documents in a given order, such as a mixture of sources, are packed stretch by
stretch, so the sequences follow that order too.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

# How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
# Documents packed together where their order counts: enough for full sequences, few beside a corpus.
STRETCH_DOCS = 4096


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(added))


@lru_cache(maxsize=2)
def _patient_encoder(description: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(description)


def _token_ids(text: str, ranks: bytes, description: str) -> list[int]:
    """Token ids of a text, the same from either library: tiktoken is faster but gives up on very long blank runs."""
    added = tuple((token["content"], token["id"]) for token in _added_tokens(description))
    try:
        return _encoder(ranks, added).encode(text, allowed_special="all")
    except ValueError:
        return _patient_encoder(description).encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _added_tokens(description: str) -> list[dict]:
    return json.loads(description)["added_tokens"]


def token_pieces(
    docs: DataFrame,
    ranks: bytes,
    description: str,
    capacity: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of every document: key, piece, start, length, ids_crc32, ids, and the piece's task and number in it.

    A document is its token ids and a separator; a null text is empty.  Only
    longer ones are cut, so that all pieces but the first are full.  ``ids`` is
    null unless ``with_ids``.  ``ranks`` is the byte-pair vocabulary and
    ``description`` the tokenizer's own file; the strings it adds have an id
    of their own wherever they stand in a text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, description))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
            rows = []
            for i, content in enumerate(batch.column(1)):
                ids = np.array([*_token_ids(content.as_py() or "", *vocabulary.value), SEPARATOR], "<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    part = ids[a:b]
                    own = part.view(np.int32) if with_ids else None
                    rows.append((i, piece, a, b - a, zlib.crc32(part.tobytes()), own, task, seen[b - a]))
                    seen[b - a] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 8
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int32()))]
                + [pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)],
                [key, "piece", "start", "length", "ids_crc32", "ids", "task", "number"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode,
        f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, number long",
    )


class _Plan:
    """Sequences under construction, as ranges of equal ones by the room they have left."""

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        self.left = counts.copy()
        self.capacity = capacity
        self.placed = np.zeros_like(counts)
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first piece, first sequence, offset

    def put(self, length: int, many: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), sequence, offset))
        self.placed[length] += many
        self.left[length] -= many

    def reduce(self) -> None:
        """Fix the pieces whose best company is certain."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                partner = self._certain_partner(length)
                if partner is None:
                    break
                many = int(self.left[length])
                if partner == length:
                    many //= 2
                elif partner:
                    many = min(many, int(self.left[partner]))
                self.put(length, many, self.sequences, 0)
                if partner:
                    self.put(partner, many, self.sequences, length)
                room = self.capacity - length - partner
                if room:
                    self.open[room].append((self.sequences, many))
                self.sequences += many

    def _certain_partner(self, length: int) -> int | None:
        """Length of the one partner that loses nothing, 0 for none at all, None if it is not certain."""
        room = self.capacity - length
        others = self.left[: room + 1].copy()
        if length <= room:
            others[length] -= 1
        fitting = np.flatnonzero(others)
        if not len(fitting):
            return 0
        best = int(fitting[-1])
        smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
        if best == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
            return best
        if len(smallest) == 3 and smallest.sum() <= room:
            return None
        # At most two fit: compare the best partner with the longest pair.
        mates = fitting[np.searchsorted(fitting, room - fitting, side="right") - 1]
        pairs = fitting + mates
        return best if pairs[pairs <= room].max(initial=0) <= best else None

    def best_fit(self) -> None:
        """Put each remaining piece where it leaves the least room, the longest first."""
        for length in range(self.capacity, 0, -1):
            while many := int(self.left[length]):
                room = next((r for r in range(length, self.capacity) if self.open.get(r)), None)
                if room is None:
                    each = self.capacity // length
                    self.open[self.capacity].append((self.sequences, -(-many // each)))
                    self.sequences += -(-many // each)
                    room = self.capacity
                first, free = self.open[room].pop()
                used = min(free, many)
                self.put(length, used, first, self.capacity - room)
                if free > used:
                    self.open[room].append((first + used, free - used))
                if room > length:
                    self.open[room - length].append((first, used))


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, first piece, first sequence, offset) for ``counts[n]`` pieces of length n."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.runs


def _places(runs: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers, by sorted runs."""
    # One sorted key for (length, piece): a piece's run is the last one that does not start after it.
    starts = (runs[:, 0] << 48) + runs[:, 1]
    run = runs[np.searchsorted(starts, (length << 48) + rank, side="right") - 1]
    return run[:, 2] + rank - run[:, 1], run[:, 3]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each written piece its ``sequence_id`` and ``offset``; pieces of a sequence follow without a gap."""
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 4)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = _places(runs, length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    numbered = pieces.join(tasks.select("length", "task", before.alias("_before")), ["length", "task"])
    placed = numbered.withColumn("_place", place("length", F.col("number") + F.col("_before")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "number")], "_place.*")


def pack_in_order(pieces: DataFrame, capacity: int = 2048, stretch_docs: int = STRETCH_DOCS) -> DataFrame:
    """Like ``pack``, with sequences in the order of ``_position``, the place of a piece's document from 0 up.

    A sequence holds pieces of one stretch of about ``stretch_docs`` documents
    and is numbered by the place of its first piece, the longest.
    """
    total = pieces.where("piece = 0").count()
    many = max(1, total // stretch_docs)
    stretch = F.floor(F.col("_position") * many / max(1, total)).cast("long")

    def plan(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_position", "ascending"), ("piece", "ascending")])
        length = table["length"].to_numpy()
        by_length = np.argsort(length, kind="stable")
        counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[by_length] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 4)
        sequence, offset = _places(runs, length, rank)
        first = sequence[offset == 0]
        number = np.empty(len(first), np.int64)
        number[first] = np.arange(len(first))
        return table.drop_columns("length").append_column("_number", pa.array(number[sequence])).append_column("offset", pa.array(offset))

    light = pieces.select(stretch.alias("_stretch"), "_position", "piece", "length")
    placed = light.groupBy("_stretch").applyInArrow(plan, "_stretch long, _position long, piece int, _number long, offset long")
    placed = write_and_read(placed, f"{shared_dir(pieces.sparkSession)}/corpus/places")
    sizes = placed.groupBy("_stretch").agg((F.max("_number") + 1).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")
    placed = placed.join(F.broadcast(sizes.select("_stretch", before.alias("_before"))), "_stretch")
    placed = placed.select("_position", "piece", (F.col("_before") + F.col("_number")).alias("sequence_id"), "offset")
    own = [c for c in pieces.columns if c not in ("task", "number", "_position")]
    return pieces.join(placed, ["_position", "piece"]).select(*own, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    with_ids: bool = True,
    position: str | None = None,
    stretch_docs: int = STRETCH_DOCS,
    **columns: str,
) -> DataFrame:
    """Tokenise documents and pack their pieces; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.

    ``position`` names a column that numbers the documents from 0 in the order
    the sequences are to follow; without it they follow none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        description = file.read()
    key = columns.get("key", "doc_id")
    if position:
        docs = docs.withColumn(key, F.struct(F.col(key).alias("key"), F.col(position).cast("long").alias("position")))
    pieces = token_pieces(docs, ranks, description, capacity, with_ids=with_ids, **columns)
    pieces = write_and_read(pieces, f"{shared_dir(docs.sparkSession)}/corpus/pieces")
    if not position:
        return pack(pieces, capacity)
    pieces = pieces.withColumns({"_position": F.col(key)["position"], key: F.col(key)["key"]})
    return pack_in_order(pieces, capacity, stretch_docs)


def run_packing(spark, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, with_ids=False).drop("ids")
