"""Document fingerprints from mid-frequency terms under randomised lexicons.

Very common terms say nothing about a document and very rare ones change with
every typo, so only terms whose document frequency lies within a band are
kept.  A document's distinct band terms are drawn into several random
lexicon subsets, and each subset's sorted terms are hashed.  An edit changes
the subsets it touches and leaves the others, so the share of equal hashes
tells how alike two documents are.  Subsets thin out with the number of terms
a document has, so that a typical subset holds about one term.

Texts with few terms in the band, such as short ones, are told apart by all
their terms instead.  Every fingerprint holds both kinds of hashes, and which
counts is settled when two are compared, so an edit cannot make them differ in kind.

Everything is built from Spark's own functions.  Terms are counted by hash
bucket, so the lexicon has a fixed size whatever the corpus holds, and a
fingerprint is computed within its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Term hashes are counted in this many buckets.
BUCKETS = 1 << 18
# Subsets per density; a fingerprint holds two neighbouring densities.
SUBSETS = 16
_DIGITS = 6
_NO_TERM = "-" * _DIGITS
# Characters of the level and the hashes of one kind.
_WIDTH = 2 + 2 * SUBSETS * _DIGITS
# Band terms count if both fingerprints have at least this many hashes of them.
ENOUGH = 8


def _terms(text: Column) -> Column:
    """Distinct hashes of the lower-cased letter and digit runs of a text."""
    parts = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.transform(parts, lambda t: F.xxhash64(t)))


def _bucket(term: Column) -> Column:
    return F.shiftrightunsigned(term, 46).cast("int")


def fit_lexicon(docs: DataFrame, text: str = "text", least: float = 0.001, most: float = 0.05) -> list[int]:
    """Mark the term buckets found in a share of distinct texts between ``least`` and ``most``.

    Every term of every distinct text counts.  The result has one bit per bucket, in 64-bit words.
    """
    same = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    total = docs.select(F.count_distinct(same)).first()[0]
    buckets = F.transform(_terms(F.col(text)), _bucket)
    texts = docs.select(same.alias("same"), buckets.alias("buckets")).dropDuplicates(["same"])
    counted = texts.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    marks = [0] * (BUCKETS // 64)
    for row in counted.where(F.col("count").between(least * total, most * total)).select("bucket").toLocalIterator():
        marks[row["bucket"] // 64] |= 1 << row["bucket"] % 64
    return [m - (1 << 64) if m >> 63 else m for m in marks]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """Fingerprint of a text: the density level and a short hash per lexicon subset, of the band terms and of all terms.

    Equal texts have equal fingerprints.  A null or wordless text has no hashes.
    """
    # One literal array; the optimizer folds the split and the cast.
    marks = F.split(F.lit(",".join(map(str, lexicon))), ",").cast("array<bigint>")

    def in_band(term: Column) -> Column:
        at = _bucket(term)
        return F.getbit(F.get(marks, F.shiftright(at, 6)), at.bitwiseAND(F.lit(63))) == 1

    def both_kinds(terms: Column) -> Column:
        banded = F.filter(terms, in_band)
        return F.concat(_let(banded, _subset_hashes), _let(terms, _subset_hashes))

    return _let(_terms(text), both_kinds)


def _subset_hashes(terms: Column) -> Column:
    """Level and subset hashes of a document's terms.

    At level n the lexicon falls into SUBSETS * 2**n random subsets, of which
    the first SUBSETS are hashed.  The level follows the number of terms.
    """
    level = F.ceil(F.log2(F.greatest(F.size(terms), F.lit(SUBSETS)).cast("double") / SUBSETS)).cast("int")

    def at_level(many: Column) -> Column:
        def subset(term: Column) -> Column:
            return F.shiftrightunsigned(term, 2).bitwiseAND(many - 1)

        def hashes(kept: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: subset_hash(kept, k))

        def subset_hash(kept: Column, k: Column) -> Column:
            inside = F.filter(kept, lambda t: subset(t) == k)
            return F.when(F.size(inside) > 0, F.right(F.hex(F.xxhash64(inside)), F.lit(_DIGITS))).otherwise(F.lit(_NO_TERM))

        return F.array_join(_let(F.array_sort(F.filter(terms, lambda t: subset(t) < SUBSETS)), hashes), "")

    def both(n: Column) -> Column:
        many = (F.pow(F.lit(2.0), n) * SUBSETS).cast("long")
        return F.concat(F.lpad(n.cast("string"), 2, "0"), _let(many, at_level), _let(many * 2, at_level))

    return _let(level, both)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal subset hashes (0 to 1) at the densities both fingerprints hold.

    Subsets empty on both sides do not count.  The hashes are those of the band
    terms if both texts have enough of them, else those of all terms.  Texts
    whose numbers of terms differ more than about fourfold share no density and
    score 0; two equal fingerprints score 1.
    """

    def hashes(value: Column) -> Column:
        """How many subsets of band terms, at the first density, are not empty."""
        first = F.substring(value, 3, SUBSETS * _DIGITS)
        return SUBSETS - (F.length(first) - F.length(F.replace(first, F.lit("-"), F.lit("")))) / _DIGITS

    enough = (hashes(one) >= ENOUGH) & (hashes(other) >= ENOUGH)
    start = F.when(enough, 1).otherwise(1 + _WIDTH)
    return F.when(one == other, 1.0).otherwise(
        _let(
            F.struct(F.substring(one, start, F.lit(_WIDTH)).alias("a"), F.substring(other, start, F.lit(_WIDTH)).alias("b")),
            lambda kind: _share(kind["a"], kind["b"]),
        )
    )


def _share(one: Column, other: Column) -> Column:
    """Share of equal hashes of one kind."""
    levels = [F.substring(f, 1, 2).cast("int") for f in (one, other)]
    shift = levels[0] - levels[1]
    width = SUBSETS * _DIGITS

    def part(value: Column, skip: Column) -> Column:
        """The densities both have: all, or the half that the other one holds too."""
        return F.when(shift == 0, F.substring(value, 3, 2 * width)).otherwise(F.substring(value, F.when(skip, 3 + width).otherwise(3), F.lit(width)))

    a, b = part(one, shift < 0), part(other, shift > 0)
    pairs = F.transform(
        F.sequence(F.lit(0), (F.length(a) / _DIGITS).cast("int") - 1),
        lambda k: F.struct(
            F.substring(a, k * _DIGITS + 1, F.lit(_DIGITS)).alias("a"),
            F.substring(b, k * _DIGITS + 1, F.lit(_DIGITS)).alias("b"),
        ),
    )
    used = F.filter(pairs, lambda p: (p["a"] != _NO_TERM) | (p["b"] != _NO_TERM))
    same = F.filter(used, lambda p: p["a"] == p["b"])
    share = F.when(F.size(used) > 0, F.size(same) / F.size(used)).otherwise(0.0)
    return F.when(F.abs(shift) > 1, 0.0).otherwise(share)
