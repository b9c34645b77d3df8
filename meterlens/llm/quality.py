"""Text quality by a kernel ridge classifier on document statistics.

Each text becomes a short list of statistics. Random Fourier features approximate a
Gaussian kernel on them, so the classifier is one linear system: every partition adds
up its share of the normal equations, and only sums of a fixed size reach the driver.
Isotonic calibration then turns the ridge output into a probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch, materialize

STATISTICS = (
    "log_words", "word_length", "long_words", "distinct_words", "repeated_next", "top_word", "upper", "digits",
    "bars", "marks", "stops", "other_ascii", "non_ascii", "bare_words", "distinct_lines", "log_line_words",
)


def _codes(characters: str) -> list[int]:
    return [ord(c) for c in characters]


def statistics(text: bytes) -> list[float]:
    """The ``STATISTICS`` of a whole text; all 0 without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum()
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    lines = text.split(b"\n")
    share = [
        counts[_codes("|")].sum(), counts[_codes("#$%&*<>@\\^_~{}[]=+")].sum(), counts[_codes("!?")].sum(),
        counts[_codes("\"'()-/:;`")].sum(), counts[128:].sum(),
    ]
    return [
        math.log(n), math.log(size / n), sum(len(w) > 24 for w in words) / n, len(seen) / n,
        sum(map(bytes.__eq__, words[1:], words)) / n, max(seen.values()) / n,
        counts[65:91].sum() / max(letters, 1), counts[48:58].sum() / size,
        *(math.sqrt(s / size) for s in share), sum(map(bytes.isalpha, words)) / n,
        len(set(lines)) / len(lines), math.log(n / len(lines) + 1),
    ]


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``stats``, the list of ``STATISTICS`` of each whole text (NULL as empty)."""

    def start():
        return lambda texts: [[statistics(t or b"") for t in texts]]

    return common.add_columns(docs, text, "stats array<double>", start, keep, as_bytes=True)


class FourierFeatures:
    """Standardised statistics to ``cos(W x + b)``, with ``W`` drawn for a Gaussian kernel."""

    def __init__(self, mean: np.ndarray, std: np.ndarray, n_features: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.mean, self.std = mean, np.where(std > 1e-9, std, 1.0)
        self.weights = draw.normal(0, 1 / width, (len(mean), n_features))
        self.phases = draw.uniform(0, 2 * np.pi, n_features)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.std, -8, 8)
        waves = np.cos(x @ self.weights + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def normal_equations(labelled: DataFrame, features: FourierFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``x xᵀ`` and ``x y`` over all rows of ``labelled`` (``stats``, ``label``)."""

    def start():
        def work(batch: pa.RecordBatch) -> list:
            x = features(_matrix(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False)
            sums = np.hstack([x.T @ x, (x.T @ y)[:, None]])
            return [list(range(len(sums))), list(sums)]

        return work

    parts = common.map_batches(labelled.select("stats", F.col("label").cast("double")), "i int, sums array<double>", start)
    total = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("s")).select("i", vector_to_array("s"))
    both = np.array([s for _, s in sorted(tuple(r) for r in total.collect())])
    return both[:, :-1], both[:, -1]


def rising_fit(x: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling neighbours that fall: block centres and values."""
    blocks: list[list[float]] = []
    for at, value, w in zip(x, share, weight, strict=True):
        blocks.append([at * w, value * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks).T
    return sums[0] / sums[2], sums[1] / sums[2]


class QualityModel:
    """Ridge weights on Fourier features, and the calibration curve."""

    def __init__(self, features: FourierFeatures, weights: np.ndarray):
        self.features, self.weights = features, weights
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def add_scores(stats: DataFrame, score, keep: list[str]) -> DataFrame:
    """Add ``score``, computed by ``score`` from a matrix of statistics."""

    def start():
        def work(rows: list[list[float]]) -> list[np.ndarray]:
            return [score(np.array(rows, float).reshape(-1, len(STATISTICS)))]

        return work

    return common.add_columns(stats, "stats", "score double", start, keep)


def fit_quality(
    labelled: DataFrame, n_features: int = 400, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel | None:
    """Fit on all rows of ``labelled`` (``stats``, ``label`` 0 or 1); None without rows.

    ``width`` is the kernel's width in standard deviations and ``ridge`` the penalty
    per row. Calibration counts labels on a grid of raw scores in steps of 0.002, so
    its size doesn't depend on the number of rows.
    """
    if labelled.isEmpty():
        return None
    moments = labelled.select(Summarizer.metrics("mean", "std", "count").summary(array_to_vector("stats")).alias("m")).first()
    features = FourierFeatures(moments.m.mean.toArray(), moments.m.std.toArray(), n_features, width, seed)
    gram, target = normal_equations(labelled, features)
    penalty = np.eye(len(gram)) * (ridge * moments.m["count"])
    penalty[-1, -1] = 1e-9
    model = QualityModel(features, np.linalg.solve(gram + penalty, target))
    raw = add_scores(labelled, model.raw, ["label"])
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) / 0.002)
    grid = raw.groupBy(step.alias("step")).agg(F.avg("label"), F.count("*")).orderBy("step").collect()
    at, share, weight = np.array([tuple(r) for r in grid], float).T
    model.curve = rising_fit(at * 0.002, share, weight)
    return model


def score_quality(stats: DataFrame, model: QualityModel | None, keep: list[str], threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold``).
    Without a model every score is 0.5."""
    scored = add_scores(stats, model.score, keep) if model else stats.select(*keep, F.lit(0.5).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents whose labels are never learned from."""
    return common.id_fold(doc_id, 5) == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths."""
    with Scratch(spark) as scratch:
        stats = scratch.materialize(text_statistics(common.load(spark, tables_dir, "documents"), keep=["doc_id"]), "text_statistics")
        labels = common.load(spark, tables_dir, "labels").where(F.col("quality").isNotNull())
        known = stats.where(~held_out()).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
        model = fit_quality(scratch.materialize(known.select("stats", "label"), "labelled_statistics"))
        scored = score_quality(stats, model, ["doc_id"])
        return materialize(scored.select("doc_id", held_out().alias("held_out"), "score", "predicted"), "document_quality")
