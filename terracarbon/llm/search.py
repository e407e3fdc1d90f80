"""Exact top-k search by BM25 over an inverted index, pruned by block maxima.

The documents are indexed in shards of some thousand, each one row of a
written table: its words, their postings, and the length of every document.
The number of documents, their mean length and every word's document count are
taken over all shards, so scores from different shards compare and the best of
each shard merge into the exact best of all.

Within a shard, a query's rare words are read from their postings first; they
are few.  The widespread words, which make up most postings, are kept in a table
of words by documents with the most that each word gives any document of a block
(block maxima).  A document is scored in full only if its rare words and the
maxima of its block together reach the score to beat; all others are skipped.
Documents with the same widespread words, which mostly means the same language,
stand together, so that these maxima are low for most other queries.

The score to beat is the k-th best found so far in any shard, and of equal
scores the smaller key.  Shards are therefore searched in turns: one first, and
then each time about three times as many as before.  A turn thus returns some 3k
documents for a query, however many shards it reads.

Queries are handed to the shards in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracarbon.llm.byte_text import LOWER, WORDLIKE, prefix_hashes, slices, span_hashes, text_buffer, words
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

# BM25: how soon repeats of a word stop counting, and how much a document's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# A shard is closed once it has this many documents or words.
SHARD_DOCS = 4096
SHARD_WORDS = 2_000_000
# Documents that share one upper bound per word.
BLOCK_DOCS = 16
# Documents are ordered by which of this many most widespread words they hold.
ORDER_WORDS = 24
# Words in one of this many documents or more are kept in a table, which has a bounded number of cells.
WIDESPREAD = 16
TABLE_CELLS = 4_000_000
# A query with more than one in this many documents left to score has the whole table multiplied.
MANY_PIVOTS = 8
# Queries that walk a shard together, and the postings that they may read.
TOGETHER = 64
POSTINGS_TOGETHER = 1_000_000
# After each turn, at most about this many times the shards have been searched that had been before it.
TURN_GROWTH = 4
# Shards are dealt to lots of growing size, so many for each doubling, and a turn takes whole lots.
LOTS_A_DOUBLING = 8
LOTS = 128
# Query words that are handed to all shards at a time.
WORDS_AT_ONCE = 2_000_000
# Scores are compared at this many decimals, so equal texts tie whatever the order of addition.
DECIMALS = 6


def _counted(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's index, then text, word and count of each distinct word, and text lengths.

    Words are runs of letters and digits with A-Z lower-cased, as 64-bit hashes.
    """
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        part = LOWER[data[offsets[a] : offsets[b]]]
        found = words(part, offsets[a : b + 1] - offsets[a], WORDLIKE)
        terms, text = span_hashes(prefix_hashes(part), found.starts, found.ends), found.text
        order = np.lexsort((terms, text))
        terms, text = terms[order], text[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        yield a, text[starts], terms[starts], np.diff(starts, append=len(terms)), np.diff(found.first)


def _shard(keys: list[pa.Array], runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One index row of the documents gathered so far."""
    docs, terms, times, lengths = (np.concatenate(c) for c in zip(*runs, strict=True))
    size = len(lengths)
    found, word, counts = np.unique(terms, return_inverse=True, return_counts=True)
    holds = np.zeros(size, np.int64)
    for bit, common in enumerate(np.argsort(counts, kind="stable")[-ORDER_WORDS:]):
        holds[docs[word == common]] |= 1 << bit
    like = np.argsort(holds, kind="stable")
    place = np.empty(size, np.int64)
    place[like] = np.arange(size)
    docs, lengths, names = place[docs], lengths[like], pa.concat_arrays(keys).take(pa.array(like))
    order = np.lexsort((docs, word))
    terms, starts = found, np.cumsum(counts) - counts
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
            pa.array([len(names)], pa.int64()),
            pa.array([int(lengths.sum())], pa.int64()),
            pa.array([lengths.astype("<u4").tobytes()], pa.binary()),
            pa.array([terms.astype("<u8").tobytes()], pa.binary()),
            pa.array([np.append(starts, len(order)).astype("<u4").tobytes()], pa.binary()),
            pa.array([docs[order].astype("<u4").tobytes()], pa.binary()),
            pa.array([times[order].astype("<u4").tobytes()], pa.binary()),
        ],
        ["keys", "n_docs", "n_words", "lengths", "terms", "starts", "docs", "times"],
    )


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of all rows, one row per shard; write it before searching it more than once.

    Every row is a document of its own, repeated rows and keys included.  Null
    and wordless texts count as documents of length 0.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, runs, n_docs, n_words = [], [], 0, 0
        for batch in batches:
            for first, text_of, terms, times, lengths in _counted(batch.column(1)):
                keys.append(batch.column(0).slice(first, len(lengths)))
                runs.append((text_of + n_docs, terms, times, lengths))
                n_docs += len(lengths)
                n_words += int(lengths.sum())
                if n_docs >= SHARD_DOCS or n_words >= SHARD_WORDS:
                    yield _shard(keys, runs)
                    keys, runs, n_docs, n_words = [], [], 0, 0
        if n_docs:
            yield _shard(keys, runs)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        build,
        f"keys array<{kind}>, n_docs long, n_words long, "
        "lengths binary, terms binary, starts binary, docs binary, times binary",
    )


def _document_counts(index: DataFrame) -> DataFrame:
    """In how many documents of the whole index each word stands: (term, n)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(*batch.columns, strict=True):
                terms = np.frombuffer(terms.as_buffer(), "<i8")
                counts = np.diff(np.frombuffer(starts.as_buffer(), "<u4").astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "n"])

    return index.select("terms", "starts").mapInArrow(read, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_words(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(query, term) for the distinct words of each query text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text_of, terms, _, _ in _counted(batch.column(1)):
                names = batch.column(0).take(pa.array(text_of + first))
                yield pa.RecordBatch.from_arrays([names, pa.array(terms.view(np.int64))], ["query", "term"])

    kind = queries.schema[key].dataType.simpleString()
    return queries.select(key, text).mapInArrow(read, f"query {kind}, term long")


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, start + count), one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class _Shard:
    """A shard ready for search: contribution of every posting, and a table of the widespread words with block maxima."""

    def __init__(self, row: dict[str, pa.Scalar], mean_length: float) -> None:
        def numbers(name: str, kind: str = "<u4") -> np.ndarray:
            return np.frombuffer(row[name].as_buffer(), kind)

        self.keys = row["keys"].values
        self.terms, self.docs = numbers("terms", "<u8"), numbers("docs").astype(np.int32)
        starts = numbers("starts").astype(np.int64)
        self.starts, self.counts = starts[:-1], np.diff(starts)
        self.size = len(self.keys)
        # Rank of each key, which settles ties between equal scores.
        self.rank = np.empty(self.size, np.int64)
        self.rank[pc.sort_indices(self.keys, null_placement="at_start").to_numpy()] = np.arange(self.size)
        lengths = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * numbers("lengths") / mean_length)
        times = numbers("times").astype(np.float64)
        self.gain = times * (SATURATION + 1) / (times + lengths[self.docs])
        self.n_blocks = -(-self.size // BLOCK_DOCS)

        common = np.argsort(-self.counts, kind="stable")[: TABLE_CELLS // self.size]
        common = common[self.counts[common] * WIDESPREAD >= self.size]
        self.row = np.full(len(self.terms), -1)  # each word's row in the table, -1 for rare words
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.n_blocks * BLOCK_DOCS))
        places = _places(self.starts[common], self.counts[common])
        self.table[np.repeat(np.arange(len(common)), self.counts[common]), self.docs[places]] = self.gain[places]
        self.table_most = self.table.reshape(len(common), self.n_blocks, BLOCK_DOCS).max(axis=2)

    def best(
        self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to k best documents of each query that reach its floor: query, document, score.

        The queries are numbered by their place in ``floors``, in ascending
        order; each of their words has its number in ``query``.
        """
        n, blocks, width = len(floors), self.n_blocks, self.n_blocks * BLOCK_DOCS
        slack = 10.0**-DECIMALS
        row = self.row[terms]
        common = row >= 0
        rows, row_weights = row[common], weights[common]
        ends = np.searchsorted(query[common], np.arange(n + 1))
        asked = np.zeros((n, len(self.table)))
        asked[query[common], rows] = row_weights
        bounds = asked @ self.table_most

        query, terms, weights = query[~common], terms[~common], weights[~common]
        counts = self.counts[terms]
        places = _places(self.starts[terms], counts)
        at = np.repeat(query * width, counts)
        at += self.docs[places]
        gains = self.gain[places]
        gains *= np.repeat(weights, counts)
        scores = np.bincount(at, gains, minlength=n * width).astype(float, copy=False).reshape(n, width)

        def add_widespread(i: int, docs: np.ndarray) -> np.ndarray:
            """Whole scores of some documents for query i."""
            mine = slice(ends[i], ends[i + 1])
            return scores[i, docs] + row_weights[mine] @ self.table[rows[mine][:, None], docs]

        beat = np.maximum(floors - slack, slack)
        new = np.flatnonzero(floors <= 0)
        if k < width and len(new):
            # The k documents with the best rare words give a score that the k best of the shard reach.
            for i, docs in zip(new, np.argpartition(scores[new], -k, axis=1)[:, -k:], strict=True):
                beat[i] = max(beat[i], add_widespread(i, docs).min() - slack)
        pivots = scores.reshape(n, blocks, BLOCK_DOCS) >= (beat[:, None] - bounds)[:, :, None]
        query, docs = np.nonzero(pivots.reshape(n, width))
        first = np.searchsorted(query, np.arange(n + 1))
        reached = np.empty(len(query))
        many = np.diff(first) * MANY_PIVOTS > width
        for i, whole in zip(np.flatnonzero(many), asked[many] @ self.table, strict=True):
            part = slice(first[i], first[i + 1])
            reached[part] = scores[i, docs[part]] + whole[docs[part]]
        for i in np.flatnonzero(~many & (np.diff(first) > 0)):
            part = slice(first[i], first[i + 1])
            reached[part] = add_widespread(i, docs[part])
        above = reached >= beat[query]
        query, docs, reached = query[above], docs[above], np.round(reached[above], DECIMALS)
        order = np.lexsort((self.rank[docs], -reached, query))
        query, docs, reached = query[order], docs[order], reached[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[first], docs[first], reached[first]


@dataclass(frozen=True)
class _Queries:
    """A block of queries: where each one's words end, the words as places in a sorted list, and their weights."""

    keys: pa.Array
    ends: np.ndarray
    word: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _query_block(table: pa.Table, n_docs: int) -> _Queries:
    asked = table["words"].combine_chunks()
    ends = asked.offsets.to_numpy()
    pairs = asked.flatten()
    terms, first, word = np.unique(
        pairs.field("term").to_numpy().view(np.uint64), return_index=True, return_inverse=True
    )
    n = pairs.field("n").to_numpy()[first]
    weights = np.log1p((n_docs - n + 0.5) / (n + 0.5))
    return _Queries(table["query"].combine_chunks(), ends - ends[0], word.astype(np.int32), terms, weights)


def _ahead(keys: pa.Array, others: pa.Array) -> np.ndarray:
    """Where a key comes before the other one; null comes first."""
    less = pc.if_else(pc.is_null(keys), pc.is_valid(others), pc.less(keys, others))
    return pc.fill_null(less, False).to_numpy(zero_copy_only=False)


def _search(
    index: DataFrame,
    queries: _Queries,
    floors: tuple[np.ndarray, pa.Array],
    k: int,
    mean_length: float,
    kinds: tuple[str, str],
) -> DataFrame:
    """The best of every shard for each query, if they come before its floor (score and key): (query, key, score)."""
    shared = index.sparkSession.sparkContext.broadcast((queries, *floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, floors, floor_keys = shared.value
        best = np.repeat(floors[:, None], k, axis=1)  # k scores to beat, ascending
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard({name: batch.column(name)[i] for name in batch.schema.names}, mean_length)
                if not len(shard.terms):
                    continue
                there = np.minimum(np.searchsorted(shard.terms, asked.terms), len(shard.terms) - 1)
                known = shard.terms[there] == asked.terms
                here = known[asked.word]
                query = np.repeat(np.arange(len(asked.keys)), np.diff(asked.ends))[here]
                terms, weights = there[asked.word[here]], asked.weights[asked.word[here]]
                read = np.append(0, np.cumsum(np.where(shard.row[terms] < 0, shard.counts[terms], 0)))
                ends = np.searchsorted(query, np.arange(len(asked.keys) + 1))
                found, a = [], 0
                while a < len(asked.keys):
                    b = int(np.searchsorted(read[ends], read[ends[a]] + POSTINGS_TOGETHER, side="right")) - 1
                    b = min(max(b, a + 1), a + TOGETHER, len(asked.keys))
                    part = slice(ends[a], ends[b])
                    q, docs, scores = shard.best(query[part] - a, terms[part], weights[part], best[a:b, 0], k)
                    q = q + a
                    found.append((q, docs, scores))
                    # The new scores join the k best of their queries.
                    more = np.zeros((b - a, k))
                    more[q - a, np.arange(len(q)) - np.searchsorted(q, q)] = scores
                    best[a:b] = np.sort(np.concatenate([best[a:b], more], axis=1), axis=1)[:, -k:]
                    a = b
                if found:
                    q, docs, scores = (np.concatenate(c) for c in zip(*found, strict=True))
                    keys = shard.keys.take(pa.array(docs))
                    new = (scores > floors[q]) | _ahead(keys, floor_keys.take(pa.array(q)).cast(keys.type))
                    hits = pa.record_batch([asked.keys.take(pa.array(q)), keys, pa.array(scores)], ["query", "key", "score"])
                    yield hits.filter(pa.array(new))

    return index.mapInArrow(search, f"query {kinds[0]}, key {kinds[1]}, score double")


def _floors(hits: DataFrame, queries: _Queries, k: int) -> tuple[np.ndarray, pa.Array]:
    """Score and key of the k-th best that each query of the block has so far, 0 and null if it has fewer."""
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    reached = hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k)
    table = reached.select("query", "key", "score").toArrow()
    at = pc.index_in(queries.keys, table["query"].combine_chunks())
    scores = pc.fill_null(table["score"].combine_chunks().take(at), 0.0).to_numpy(zero_copy_only=False)
    return scores, table["key"].combine_chunks().take(at)


def _turns(shards: dict[int, int]) -> list[tuple[int, int]]:
    """First and last lot of each turn, from the shards per lot; the smallest lots have the highest numbers."""
    turns, before, now = [], 0, 0
    for lot in sorted(shards, reverse=True):
        if not turns or now + shards[lot] > TURN_GROWTH * before:
            turns.append((lot, lot))
            before = now
        turns[-1] = (lot, turns[-1][1])
        now += shards[lot]
    return turns


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "query_id",
    query_text: str = "text",
) -> DataFrame:
    """The k best documents for each query: (query_id, rank, doc_id, score), by exact BM25.

    A query is the set of distinct words of its whole text.  Documents that
    share none of them are no results, so a query may have fewer than k, and a
    null or wordless one has none.  Ties go to the smaller key.  Rows that
    repeat a query key are one query of all their words.
    """
    spark = docs.sparkSession
    home = f"{shared_dir(spark)}/corpus/search"
    # A shard's lot follows from what it holds.
    chance = (F.pmod(F.xxhash64("lengths", "docs"), F.lit(1 << 30)) + 1) / F.lit(1 << 30)
    lot = F.least(F.floor(-F.log2(chance) * LOTS_A_DOUBLING), F.lit(LOTS - 1)).cast("int")
    index = write_and_read(build_index(docs, key, text).withColumn("lot", lot), f"{home}/index", ["lot"])
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, mean_length = size["docs"] or 0, max(1, size["words"] or 0) / max(1, size["docs"] or 0)

    asked = _query_words(queries, query_key, query_text).join(_document_counts(index), "term")
    asked = asked.groupBy("query").agg(F.collect_set(F.struct("term", "n")).alias("words"))
    asked = write_and_read(asked, f"{home}/queries")
    parts = -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 1) // WORDS_AT_ONCE)
    kinds = (queries.schema[query_key].dataType.simpleString(), docs.schema[key].dataType.simpleString())
    turns = _turns({r["lot"]: r["count"] for r in index.groupBy("lot").count().collect()})
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    found = []
    for part in range(parts):
        block = _query_block(asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).toArrow(), n_docs)
        floors, hits = (np.zeros(len(block.keys)), pa.nulls(len(block.keys))), []
        for first, last in turns:
            if hits:
                floors = _floors(reduce(DataFrame.unionByName, hits), block, k)
            best = _search(index.where(F.col("lot").between(first, last)), block, floors, k, mean_length, kinds)
            hits.append(write_and_read(best, f"{home}/hits"))
        found += hits

    hits = reduce(DataFrame.unionByName, found or [spark.createDataFrame([], f"query {kinds[0]}, key {kinds[1]}, score double")])
    ranked = hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def run_search(spark, root: str) -> DataFrame:
    """The ten documents most like every fiftieth document, by the words of its whole text."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    queries = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries)
