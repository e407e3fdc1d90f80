"""Toxicity from gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of abusive words, how close they stand to words
that address a reader, disguised spellings, and rates of capitals,
punctuation and symbols.  The lexicon starts from a short list of English
insults and is extended by words and word beginnings that labelled toxic
texts use and other labelled texts avoid, so other languages are covered by
their labels.  To keep a text from being judged by words learned from itself,
the sample is cut in two and each half is measured with the other half's words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracarbon.llm.boosting import Trees, fit_isotonic, fit_trees
from terracarbon.llm.byte_text import (
    LOWER,
    WORDLIKE,
    Words,
    per_text,
    prefix_hashes,
    slices,
    span_hashes,
    text_buffer,
    words,
)
from terracarbon.llm.sampling import balanced_rows, even_order
from terracarbon.llm.style_features import style_features

# Common English insults.
INSULTS = (
    "bastard bitch bollocks clown coward creep crap cretin damn degenerate despicable dickhead disgusting dumb "
    "dumbass fool freak fuck fucking garbage hate idiot idiotic imbecile jerk kill liar loser lunatic moron moronic "
    "nasty parasite pathetic pig psycho repulsive retard scum scumbag shit shut slut stupid subhuman sucks trash "
    "twat ugly useless vermin vile whore worthless wretch"
)

# Words that address a reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros"

# Letters that digits and signs stand in for when a word is disguised.
_PLAIN = LOWER.copy()
for sign, letter in zip(b"013457@$!", b"oieastasi", strict=True):
    _PLAIN[sign] = letter
_DISGUISED = WORDLIKE.copy()
_DISGUISED[list(b"@$!")] = True

# Bytes of a word's beginning that may join the lexicon; 0 stands for the whole word.
_CUTS = (0, 4, 5, 6)
_NEAR = 4


def _hashes(text: str) -> np.ndarray:
    column = pa.array(text.split())
    data, offsets = text_buffer(column)
    return np.sort(span_hashes(prefix_hashes(LOWER[data]), offsets[:-1], offsets[1:]))


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of learned whole words and of learned word beginnings, by their length in bytes."""

    learned: tuple[np.ndarray, ...]


_NOTHING = Lexicon(tuple(np.zeros(0, np.uint64) for _ in _CUTS))


def _word_hashes(sums: np.ndarray, found: Words, cut: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (or of its first ``cut`` bytes), and which words are long enough for it."""
    if not cut:
        return span_hashes(sums, found.starts, found.ends), np.ones(len(found.starts), bool)
    long_enough = found.ends - found.starts >= cut
    return span_hashes(sums, found.starts, np.minimum(found.starts + cut, found.ends)), long_enough


def learn_lexicon(texts: pa.Array, toxic: np.ndarray, least_share: float = 0.01, purity: float = 0.9) -> Lexicon:
    """Words and word beginnings that many toxic texts hold and hardly any other text does.

    A term must occur in ``least_share`` of the toxic texts, and in more of
    them than chance would give the luckiest of all rare terms.
    """
    data, offsets = text_buffer(texts)
    seen: list[list[np.ndarray]] = [[[], []] for _ in _CUTS]  # per cut: of other texts, of toxic texts
    for a, b in slices(offsets):
        part = LOWER[data[offsets[a] : offsets[b]]]
        found = words(part, offsets[a : b + 1] - offsets[a], WORDLIKE)
        sums = prefix_hashes(part)
        for k, cut in enumerate(_CUTS):
            hashes, fits = _word_hashes(sums, found, cut)
            for i in range(b - a):
                own = slice(found.first[i], found.first[i + 1])
                seen[k][int(toxic[a + i])].append(np.unique(hashes[own][fits[own]]))
    share = min(max(toxic.mean(), 1e-3), 0.9)
    learned = []
    for others, bad in seen:
        if not bad:
            return _NOTHING
        terms, n_bad = np.unique(np.concatenate(bad), return_counts=True)
        by_chance = 0.6 * np.log(len(terms) + 1) / -np.log(share)
        common = n_bad >= max(3.0, by_chance, least_share * toxic.sum())
        terms, n_bad = terms[common], n_bad[common]
        everywhere = np.sort(np.concatenate(others)) if others else np.zeros(0, np.uint64)
        n_other = np.searchsorted(everywhere, terms, "right") - np.searchsorted(everywhere, terms, "left")
        learned.append(terms[n_bad >= purity * (n_bad + n_other)])
    return Lexicon(tuple(learned))


def toxicity_features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Lexicon, nearness and disguise features beside the style features; an empty or null text is all zero."""
    data, offsets = text_buffer(column)
    insults, address = _hashes(INSULTS), _hashes(SECOND_PERSON)
    out = np.zeros((len(column), 7), np.float32)
    for a, b in slices(offsets):
        raw, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if not len(raw):
            continue
        part = LOWER[raw]
        found = words(part, own, WORDLIKE)
        sums = prefix_hashes(part)
        whole, _ = _word_hashes(sums, found, 0)
        listed = _contains(insults, whole)
        learned = _contains(lexicon.learned[0], whole)
        for terms, cut in zip(lexicon.learned[1:], _CUTS[1:], strict=True):
            if len(terms):
                hashes, fits = _word_hashes(sums, found, cut)
                learned |= _contains(terms, hashes) & fits
        bad = listed | learned
        near = np.zeros(len(whole) + 1)
        np.cumsum(_contains(address, whole), out=near[1:])
        at = np.arange(len(whole))
        first, last = found.first[found.text], found.first[found.text + 1]
        close = near[np.minimum(at + _NEAR + 1, last)] - near[np.maximum(at - _NEAR, first)] > 0
        disguised = words(raw, own, _DISGUISED)
        plain = _contains(insults, span_hashes(prefix_hashes(_PLAIN[raw]), disguised.starts, disguised.ends))
        n = np.maximum(np.diff(found.first), 1)
        hits = per_text(bad, found.first)
        hidden = np.maximum(per_text(plain, disguised.first) - per_text(listed, found.first), 0)
        out[a:b] = np.stack(
            [
                np.log1p(per_text(listed, found.first)),
                np.log1p(per_text(learned, found.first)),
                np.log1p(hits),
                np.sqrt(hits / n),
                per_text(bad & close, found.first) / np.maximum(hits, 1),
                np.log1p(hidden),
                np.sqrt(hidden / n),
            ],
            axis=1,
        )
    return np.concatenate([out, style_features(column)], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: Trees
    levels: tuple[np.ndarray, np.ndarray]

    def score(self, column: pa.Array) -> np.ndarray:
        return np.interp(self.trees.raw(toxicity_features(column, self.lexicon)), *self.levels)


def _one_of_each(texts: pa.Array) -> np.ndarray:
    """Positions of one text from each group that shares its smallest long-word hash: copies and most near copies."""
    data, offsets = text_buffer(texts)
    keys = np.zeros(len(texts), np.uint64)
    for i in range(len(texts)):
        part = LOWER[data[offsets[i] : offsets[i + 1]]]
        found = words(part, np.array([0, len(part)]), WORDLIKE)
        hashes = span_hashes(prefix_hashes(part), found.starts, found.ends)
        long_words = hashes[found.ends - found.starts >= 9]
        keys[i] = long_words.min() if len(long_words) else hashes.sum()
    return np.sort(np.unique(keys, return_index=True)[1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    sample_rows: int = 10_000,
) -> ToxicityModel:
    """Train on at most about ``sample_rows`` labelled rows, half of them toxic if there are as many.

    Rows without a label are left out, and a key labelled more than once takes
    its highest label.  The sample is drawn from the labels, so only its texts
    leave the scan of ``docs``.  The calibration weighs the rows back to the
    share of toxic texts among all labelled rows.  Without labelled rows of
    both kinds every text scores that share (0 if nothing is labelled).
    """
    judged = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    shares = {r[label]: r["count"] for r in judged.groupBy(label).count().collect()}
    total = max(sum(shares.values()), 1)
    share = shares.get(1, 0) / total
    picked = balanced_rows(judged, label, key, sample_rows)
    sample = docs.select(key, text).join(F.broadcast(picked), key).toArrow()
    texts, toxic = sample[text].combine_chunks(), sample[label].to_numpy().astype(np.int64)
    if len(texts):
        kept = _one_of_each(texts)
        texts, toxic = texts.take(pa.array(kept)), toxic[kept]
    if len(set(toxic.tolist())) < 2:
        trees = Trees(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
        return ToxicityModel(_NOTHING, trees, (np.zeros(1), np.array([share])))
    order = even_order(len(toxic))
    halves = order[::2], order[1::2]
    lexicons = [learn_lexicon(texts.take(pa.array(half)), toxic[half]) for half in halves]
    x = np.zeros((len(toxic), 0))
    for half, lexicon in zip(halves, lexicons[::-1], strict=True):
        features = toxicity_features(texts.take(pa.array(half)), lexicon)
        if not x.shape[1]:
            x = np.zeros((len(toxic), features.shape[1]), np.float32)
        x[half] = features
    # Scores for the calibration come from trees that did not see the row.
    raw = np.zeros(len(toxic))
    for fit, held in (halves, halves[::-1]):
        raw[held] = fit_trees(x[fit], toxic[fit]).raw(x[held])
    # Sampling evened out the labels; repeat the rarer outcome's counterpart so that the levels are true shares.
    sampled = toxic.mean()
    odds = (1 - share) / max(share, 1e-9) * sampled / max(1 - sampled, 1e-9)
    again = max(1, round(odds))
    copies = np.where(toxic == 1, 1, again)
    levels = fit_isotonic(np.repeat(raw, copies), np.repeat(toxic, copies))
    return ToxicityModel(learn_lexicon(texts, toxic), fit_trees(x, toxic), levels)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the chance (0 to 1) that a text is toxic; a null text scores as an empty one.  ``into`` is replaced."""

    @F.arrow_udf("double")
    def predict(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column), pa.float64())

    return docs.withColumn(into, predict(F.col(text)))


def run_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of every document; labels of four id folds in five train the model."""
    root = root.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
