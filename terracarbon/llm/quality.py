"""Text quality from positive and unlabelled documents.

Only trusted good documents are known; the rest of the web text is a mix.
With the share ``prior`` of good text in that mix, the risk of a classifier
over good and bad text can be written with the two samples at hand:

    prior * E_good[loss(+)]  +  max(0, E_mix[loss(-)] - prior * E_good[loss(-)])

The second term stands for the bad documents nobody labelled; it estimates a
risk, so it is kept from going below zero, which stops a flexible model from
fitting the noise (non-negative unbiased risk).  The model is a small network
over dense style features, trained in numpy on bounded samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracarbon.llm.sampling import balanced_rows, balanced_sample
from terracarbon.llm.style_features import NAMES, style_features


# Judged-good documents whose texts are fetched for training.
TRUSTED_ROWS = 8000


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]  # hidden weights, hidden bias, output weights, output bias
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward((np.clip((x - self.mean) / self.scale, -8, 8)), self.weights)[1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(x: np.ndarray, weights: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = weights
    hidden = np.tanh(x @ w + b)
    return hidden, hidden @ v + c[0]


def estimate_prior(labels: DataFrame, label: str = "quality") -> float:
    """Share of good documents, estimated from how many of the judged ones were judged good.

    Without any judged-bad document the share cannot be read off; 0.9 is
    assumed then.  The share is kept within 0.05 and 0.98.
    """
    row = labels.agg(F.avg(F.col(label).cast("double")).alias("share")).first()
    share = 0.9 if row is None or row["share"] is None or row["share"] >= 1 else float(row["share"])
    return min(max(share, 0.05), 0.98)


def fit_quality_model(
    good: DataFrame,
    mixed: DataFrame,
    prior: float,
    text: str = "text",
    key: str = "doc_id",
    sample_rows: int = TRUSTED_ROWS,
    hidden: int = 12,
    epochs: int = 60,
) -> QualityModel:
    """Train on about ``sample_rows`` trusted rows and as many unlabelled ones.

    Repeated texts count once in either sample, so a large group of copies
    does not outweigh the rest.  Without trusted or unlabelled rows every text
    scores ``prior``.
    """
    samples = []
    for rows in (good, mixed):
        table = balanced_sample(rows.select(key, text).withColumn("_all", F.lit(1)), "_all", key, sample_rows)
        samples.append(np.unique(style_features(table[text].combine_chunks()), axis=0))
    p, u = samples
    rng = np.random.default_rng(5)
    weights = (
        rng.normal(0, 0.3, (len(NAMES), hidden)),
        np.zeros(hidden),
        np.zeros(hidden),
        np.array([np.log(prior / (1 - prior))]),
    )
    mean, scale = np.zeros(len(NAMES)), np.ones(len(NAMES))
    if not len(p) or not len(u):
        return QualityModel(mean, scale, weights, prior)
    mean, scale = u.mean(axis=0), u.std(axis=0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (p, u))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, batches = 0, max(1, min(len(p), len(u)) // 500)
    for _ in range(max(epochs, 600 // batches)):
        p_parts, u_parts = (np.array_split(rng.permutation(len(x)), batches) for x in (p, u))
        for i, j in zip(p_parts, u_parts, strict=True):
            x = np.concatenate([p[i], u[j]])
            h, z = _forward(x, weights)
            s = _sigmoid(z)
            n_p, n_u = len(i), len(j)
            of_good = np.concatenate([np.full(n_p, prior / n_p), np.zeros(n_u)])
            negative = np.concatenate([np.full(n_p, -prior / n_p), np.full(n_u, 1 / n_u)])
            # Logistic loss: log(1 + e^-z) for a text taken as good, log(1 + e^z) for one taken as bad.
            bad_risk = negative @ np.logaddexp(0, z)
            slope = of_good * (s - 1) + negative * s if bad_risk >= 0 else -negative * s
            back = np.outer(slope, weights[2]) * (1 - h * h)
            steps = (x.T @ back, back.sum(axis=0), h.T @ slope, np.array([slope.sum()]))
            step += 1
            for w, g, m, v in zip(weights, steps, first, second, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights, prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add the chance (0 to 1) that a text is good; a null text scores as an empty one.  ``into`` is replaced."""

    @F.arrow_udf("double")
    def predict(column: pa.Array) -> pa.Array:
        return pa.array(model.score(style_features(column)), pa.float64())

    return docs.withColumn(into, predict(F.col(text)))


def run_quality(spark, root: str) -> DataFrame:
    """Quality of every document; judged documents of two id folds in three train the model."""
    root = root.rstrip("/")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    judged = labels.where(~held_out)
    trusted = balanced_rows(judged.where("quality = 1").distinct(), "quality", "doc_id", TRUSTED_ROWS)
    good = docs.join(F.broadcast(trusted), "doc_id", "left_semi")
    model = fit_quality_model(good, docs.where(~held_out), estimate_prior(judged))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
