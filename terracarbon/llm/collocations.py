"""Phrases whose words belong together, mined from stripes.

A stripe belongs to a prefix of up to three words in one language and counts
the words that follow it.  Stripes are built in each task, shuffled by prefix
and merged word by word.  They hold all that the mining needs: an entry is the
count of a phrase one word longer than the prefix, and so the total of that
phrase's own stripe; the sum of the stripe of no words is the size of the
language; and the largest entries over a phrase tell whether a longer one
subsumes it.

Prefixes grow by a word per pass over the texts.  A phrase can only be
frequent if both phrases inside it that are one word shorter are, so each pass
counts extensions of frequent prefixes alone.  Everything else that follows a
single word adds to its one entry ``OTHER``, which keeps the word's spelling
even where nothing frequent follows it.  Frequent
phrases reach the tasks as a bit table of fixed size.  With very many of them it lets
more through than needed, which costs time but changes nothing.

A stripe of a prefix that makes up a large part of the corpus is cut into
parts by the following word, so no task merges all that follows a common word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracarbon.llm.byte_text import LOWER, mix, prefix_hashes, slices, span_hashes, text_buffer, words
from terracarbon.operators.lookup import sized_broadcast
from terracarbon.session import shared_dir
from terracarbon.sources.files import write_and_read

LONGEST = 4
UNKNOWN = "und"
# Entry for places where no word follows in the piece, or none that could make a frequent phrase.
OTHER = 0
# Bits of the table of frequent phrases, and of the buckets Spark builds it from.
FILTER_BITS = 1 << 26
BUCKET_BITS = 1 << 15
# A prefix that stands at one of this many places or more often has its stripe cut into parts.
COMMON = 1_000
PARTS = 64
# Entries that a task holds before it passes its stripes on.
HELD = 2_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False

# Longer prefixes are frequent phrases of the level before, which knows their language and words.
SPELLED = 1
STRIPES = "id long, part byte, lang string, prefix array<long>, word string, next array<long>, n array<long>"
MERGED = "lang string, id long, prefix array<long>, word string, total long, next array<long>, n array<long>, phrase array<long>"


def _language_id(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _extended(ids: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ids of phrases with one more word; the id of no words is that of the language."""
    return mix(mix(ids) + word)


def _as_lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    ends = np.append(starts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _starts(ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Where a new stripe, or part of one, begins in sorted rows."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1])
    return new


class _Stripes:
    """Counts of (prefix, next word) pairs, kept sorted and summed."""

    def __init__(self, size: int, held: int) -> None:
        self.size, self.held = size, held
        self.clear()

    def clear(self) -> None:
        self.pending = 0
        self.rows = [[np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]]

    def add(self, ids: np.ndarray, following: np.ndarray, lang: np.ndarray, prefix: np.ndarray) -> None:
        self.rows.append([ids, following, np.ones(len(ids), np.int64), lang, prefix])
        self.pending += len(ids)
        if self.pending > self.held // 2:
            self.sum()

    def sum(self) -> int:
        """Add up equal pairs; return how many different ones there are."""
        columns, self.rows = [list(part) for part in zip(*self.rows, strict=True)], []

        def next_column() -> np.ndarray:
            return np.concatenate(columns.pop(0))

        ids, following = next_column(), next_column()
        order = np.lexsort((following, ids))
        ids, following = ids[order], following[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (following[1:] != following[:-1])
        first = np.flatnonzero(new)
        ids, following = ids[first], following[first]
        n = next_column()[order]
        n = np.add.reduceat(n, first) if len(first) else n
        first = order[first]
        self.rows = [[ids, following, n, next_column()[first], next_column()[first]]]
        self.pending = 0
        return len(first)

    def batch(self, names: list[str], common: np.ndarray, spelled: dict[int, str]) -> pa.RecordBatch:
        """The stripes as rows, those of common prefixes in parts.

        The entries of a row go by their count, so that the shuffle can compress the many small ones.
        """
        self.sum()
        ids, following, n, lang, prefix = self.rows[0]
        part = (following % np.uint64(PARTS)).astype(np.int8)
        if self.size:
            part[~np.isin(ids, common)] = 0
        order = np.lexsort((n, part, ids))
        first = np.flatnonzero(_starts(ids[order], part[order]))
        head = order[first]
        self.clear()
        language = pa.array(names, pa.string()).take(pa.array(lang[head])) if self.size <= SPELLED else pa.nulls(len(head), pa.string())
        # Empty and not null where it has no words: Spark takes far longer to hand on lists that are all null.
        own = prefix[head] if self.size == SPELLED else prefix[:0]
        words_before = _as_lists(own, np.minimum(np.arange(len(head)), len(own)))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[head].view(np.int64)),
                pa.array(part[head]),
                language,
                words_before,
                pa.array([spelled.get(int(i)) for i in ids[head]] if spelled else [None] * len(head), pa.string()),
                _as_lists(following[order], first),
                _as_lists(n[order], first),
            ],
            [field.split()[0] for field in STRIPES.split(", ")],
        )


def _count_stripes(size: int, frequent, common, held: int):
    """Stripes of all prefixes of ``size`` words in the rows (lang, text) of a task."""

    def known(ids: np.ndarray) -> np.ndarray:
        bits = frequent.value
        at = ids & np.uint64(FILTER_BITS - 1)
        return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, names, numbers, spelled = _Stripes(size, held), [], {}, {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            for name in codes.dictionary.to_pylist():
                if name not in numbers:
                    numbers[name] = len(names)
                    names.append(name)
            here = np.array([numbers[name] for name in codes.dictionary.to_pylist()], np.int64)[codes.indices.to_numpy()]
            roots = np.array([_language_id(name) for name in names], np.uint64)
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets):
                part = LOWER[data[offsets[a] : offsets[b]]]
                found = words(part, offsets[a : b + 1] - offsets[a], _WORD)
                if not len(found.starts):
                    continue
                word = span_hashes(prefix_hashes(part), found.starts, found.ends)
                text = found.text
                piece = np.cumsum(_ENDS[part])[found.starts]
                lang = here[a:b][text]
                # Whether the next word stands in the same piece.
                follows = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
                ids, whole = roots[lang], np.ones(len(word), bool)
                for k in range(size):
                    ids = _extended(ids, np.append(word[k:], np.zeros(k, np.uint64)))
                    if k:
                        whole &= np.append(follows[k - 1 :], np.zeros(k - 1, bool))
                if size:
                    more = whole & np.append(follows[size - 1 :], np.zeros(size - 1, bool))
                    frequents = known(ids)
                    more &= np.append(frequents[1:], False)
                    following = np.where(more, np.append(word[size:], np.zeros(size, np.uint64)), np.uint64(OTHER))
                    at = np.flatnonzero(more if size > 1 else whole & frequents)
                else:
                    following, at = word, np.arange(len(word))
                stripes.add(ids[at], following[at], lang[at], word[at])
                if size == 1:
                    some, where = np.unique(ids[at], return_index=True)
                    for i, w in zip(some.tolist(), at[where], strict=True):
                        if i not in spelled:
                            spelled[i] = part[found.starts[w] : found.ends[w]].tobytes().decode()
            if len(stripes.rows[0][0]) > held:
                yield stripes.batch(names, common.value, spelled)
        yield stripes.batch(names, common.value, spelled)

    return count


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge rows of one stripe: first row of each stripe, then stripe, next word and count of each entry."""
    new = _starts(table["id"].to_numpy(), table["part"].to_numpy())
    following, n = table["next"].combine_chunks(), table["n"].combine_chunks()
    stripe = np.repeat(np.cumsum(new) - 1, np.diff(following.offsets.to_numpy()))
    following, n = following.flatten().to_numpy(), n.flatten().to_numpy()
    order = np.lexsort((following, stripe))
    stripe, following = stripe[order], following[order]
    first = np.flatnonzero(np.append(True, (stripe[1:] != stripe[:-1]) | (following[1:] != following[:-1])))
    return np.flatnonzero(new), stripe[first], following[first], np.add.reduceat(n[order], first)


def _merge_stripes(least: int):
    """Rows of one stripe, which arrive one after the other, as one with its sum and its frequent entries."""

    def finished(table: pa.Table) -> pa.RecordBatch:
        rows, stripe, following, n = _summed(table)
        totals = np.bincount(stripe, weights=n, minlength=len(rows)).astype(np.int64)
        kept = (n >= least) & (following != OTHER)
        stripe, following, n = stripe[kept], following[kept], n[kept]
        heads = table.take(pa.array(rows)).combine_chunks()
        ids = heads["id"].to_numpy().view(np.uint64)
        first = np.searchsorted(stripe, np.arange(len(rows)))
        columns = [heads[c].combine_chunks() for c in ("lang", "id", "prefix", "word")]
        columns += [pa.array(totals), _as_lists(following, first), _as_lists(n, first)]
        columns += [_as_lists(_extended(ids[stripe], following.view(np.uint64)), first)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "id", "prefix", "word", "total", "next", "n", "phrase"])

    def shortened(table: pa.Table) -> pa.Table:
        """Rows of one stripe as one row."""
        _, _, following, n = _summed(table)
        one = table.slice(0, 1)
        for name, values in (("next", following), ("n", n)):
            one = one.set_column(one.schema.get_field_index(name), name, _as_lists(values, np.zeros(1, np.int64)))
        return one

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            last = int(np.flatnonzero(_starts(table["id"].to_numpy(), table["part"].to_numpy()))[-1])
            if last:
                yield finished(table.slice(0, last))
            held = shortened(table.slice(last))
        if held is not None:
            yield finished(held)

    return merge


def _frequent_phrases(stripes: DataFrame) -> np.ndarray:
    """Bit table of the phrases that are entries of ``stripes``."""
    ids = stripes.select(F.explode("phrase").alias("id")).select(F.col("id").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    buckets = ids.groupBy(F.expr(f"bit div {BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET_BITS).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        at = row["bucket"] * BUCKET_BITS // 8
        table[at : at + BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def prefix_stripes(docs: DataFrame, text: str, lang: str, least: int, home: str, held: int = HELD) -> list[DataFrame]:
    """Merged stripes of the prefixes of 0, 1, 2 and 3 words: total, and the frequent next words with their counts.

    Prefixes of two and three words without a frequent next word are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    levels: list[DataFrame] = []
    frequent, common, places = np.zeros(0, np.uint8), np.zeros(0, np.uint64), 0
    for size in range(LONGEST):
        if levels:
            frequent = _frequent_phrases(levels[-1])
            places = places or levels[0].agg(F.sum("total")).first()[0] or 0
            entries = levels[-1].select(F.explode(F.arrays_zip("phrase", "n")).alias("e"))
            # At most COMMON phrases of one length can each stand at one of COMMON places.
            found = entries.where(F.col("e.n") * COMMON >= F.lit(places)).select("e.phrase").collect()
            common = np.array([r["phrase"] for r in found], np.int64).view(np.uint64)
        send = spark.sparkContext.broadcast
        counted = texts.mapInArrow(_count_stripes(size, send(frequent), send(common), held), STRIPES)
        merged = counted.repartition("id", "part").sortWithinPartitions("id", "part").mapInArrow(_merge_stripes(least), MERGED)
        if size > SPELLED:
            shorter = levels[-1].select("lang", "prefix", F.explode(F.arrays_zip("phrase", "next")).alias("e"))
            shorter = shorter.select(F.col("e.phrase").alias("id"), "lang", F.concat("prefix", F.array("e.next")).alias("prefix"))
            merged = merged.where(F.size("next") > 0).drop("lang", "prefix").join(shorter, "id")
        levels.append(write_and_read(merged, f"{home}/stripes_{size}"))
    return levels


def _with_parts(stripes: DataFrame) -> DataFrame:
    """A row per entry: the phrase, and for every cut the ids of what stands before and after it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            following = batch["next"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(following.offsets.to_numpy()))
            if not len(row):
                continue
            size = len(batch["prefix"][0])
            prefix = batch["prefix"].flatten().to_numpy().reshape(-1, size)[row]
            phrase = np.column_stack([prefix, following.flatten().to_numpy()]).view(np.uint64)
            langs = batch["lang"].dictionary_encode()
            roots = np.array([_language_id(name) for name in langs.dictionary.to_pylist()], np.uint64)
            root = roots[langs.indices.to_numpy()][row]

            def ids(first: int, last: int) -> np.ndarray:
                out = root
                for k in range(first, last):
                    out = _extended(out, phrase[:, k])
                return out

            cuts = np.arange(1, size + 1)
            starts = np.arange(len(row))
            before = np.column_stack([ids(0, k) for k in cuts])
            after = np.column_stack([ids(k, size + 1) for k in cuts])
            columns = [batch["lang"].take(pa.array(row)), batch["phrase"].flatten(), batch["n"].flatten()]
            columns += [_as_lists(phrase.ravel(), starts * (size + 1))]
            columns += [_as_lists(part.ravel(), starts * size) for part in (before, after)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "id", "a", "words", "before", "after"])

    return stripes.mapInArrow(split, "lang string, id long, a long, words array<long>, before array<long>, after array<long>")


def _first_by(df: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; parts of a group are thinned out before they meet."""
    parts = df.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(64)))
    thin = parts.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
    thin = thin.where(F.col("_at") <= most).drop("_part", "_at")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")
    return thin.withColumn("rank", rank).where(F.col("rank") <= most)


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 30,
    subsumed: int = 80,
    most: int = 2000,
    held: int = HELD,
) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to four words of one piece of text between punctuation
    marks or line breaks, and stands there ``a`` times, at least ``least``.
    Cut in two, with parts that stand ``l`` and ``r`` times, it scores
    2,000,000 a / (l + r), rounded down; the worst cut counts, then the
    earliest.  Phrases inside a longer one that has ``subsumed`` percent of
    their count or more are left out.  ``n`` counts the words of the language.
    A-Z are lower-cased; a null language is ``und``; a null text has no words.
    A task keeps up to about ``held`` different entries before it passes them on.
    """
    home = f"{shared_dir(docs.sparkSession)}/corpus/collocations"
    levels = prefix_stripes(docs, text, lang, least, home, held)
    phrases = _with_parts(levels[1])
    for stripes in levels[2:]:
        phrases = phrases.unionByName(_with_parts(stripes))
    phrases = write_and_read(phrases, f"{home}/phrases")
    # The parts of a phrase have up to three words and are at least as frequent, so each is an entry of a shorter prefix.
    entries = reduce(DataFrame.unionByName, [stripes.select("phrase", "n") for stripes in levels[:-1]])
    totals = entries.select(F.explode(F.arrays_zip("phrase", "n")).alias("e")).select("e.phrase", "e.n")
    totals = write_and_read(totals, f"{home}/totals")

    # A phrase inside a much longer one is also inside one that is longer by a word and at least as frequent.
    inner = F.explode(F.array(F.element_at("before", -1), F.element_at("after", 1)))
    longer = phrases.where(F.size("words") > 2).select(inner.alias("id"), F.col("a").alias("longer"))
    longer = longer.groupBy("id").agg(F.max("longer").alias("longer"))
    own = phrases.join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < subsumed * F.col("a"), F.lit(True)))

    cuts = own.select("id", "a", F.posexplode(F.arrays_zip("before", "after")).alias("cut", "part"))
    parts = sized_broadcast(totals)
    cuts = cuts.join(parts.toDF("_before", "l"), F.col("part.before") == F.col("_before"))
    cuts = cuts.join(parts.toDF("_after", "r"), F.col("part.after") == F.col("_after"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    worst = cuts.groupBy("id").agg(F.min(F.struct(score, "cut", "l", "r")).alias("worst"))

    vocabulary = levels[1].where("word is not null").groupBy("lang", F.col("prefix")[0].alias("hash")).agg(F.min("word").alias("word"))
    spelled = own.select("id", "lang", F.posexplode("words").alias("at", "hash")).join(sized_broadcast(vocabulary), ["lang", "hash"])
    spelled = spelled.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("id", F.concat_ws(" ", "words.word").alias("phrase"))

    scored = own.select("id", "lang", "a").join(worst, "id").join(spelled, "id").select("*", "worst.*")
    best = _first_by(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    sizes = levels[0].groupBy("lang").agg(F.sum("total").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("text", "lang")
    return collocations(docs)
