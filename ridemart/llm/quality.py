"""Text quality classifier learned from trusted good texts and unlabelled web text.

Reliable examples of bad text are rare and never cover what a crawl holds, so the classifier is trained by
positive-unlabelled learning: trusted good documents against a sample of the whole corpus, in which good
documents have an estimated share (the class prior).  The loss is the non-negative unbiased risk of Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017): the part of the
unlabelled loss that its good documents explain is subtracted, and where that would turn the rest negative,
the step undoes the overfitting instead.

Features describe how a text is written (letters, marks, repetition, line shapes), not what it says, and are
taken from the whole text.  The fit runs on a bounded sample, whose size is a parameter; scoring runs on the
executors over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

SAMPLE_ROWS = 12_000
MARKS = b".,;:!?|*#$%&@/\\_=+~^<>(){}[]\"'-"
KEEP_FROM = 0.3


def features(text: str | None) -> np.ndarray:
    """How a text is written, as numbers of comparable size; null and empty texts have all counts at 0."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size = max(len(data), 1)
    byte = np.bincount(data, minlength=256)
    words = text.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    top = counts.most_common(1)[0][1] if counts else 0
    pairs = len(set(zip(words, words[1:])))
    ends = Counter(w[-1] for w in counts)
    distinct = max(len(counts), 1)
    shares = [
        byte[48:58].sum() / size,
        byte[65:91].sum() / size,
        byte[97:123].sum() / size,
        byte[128:].sum() / size,
        byte[:32].sum() / size,
        sum(map(str.isupper, counts)) / distinct,
        sum(map(str.isalpha, counts)) / distinct,
        sum(v for k, v in ends.items() if not k.isalnum()) / distinct,
        top / n,
        1 - distinct / n,
        1 - pairs / max(len(words) - 1, 1),
        1 - len(set(lines)) / max(len(lines), 1),
        sum(x.rstrip()[-1] in ".!?:\"'" for x in lines) / max(len(lines), 1),
    ]
    marks = byte[np.frombuffer(MARKS, np.uint8)] / n
    lengths = [np.log1p(len(words)) / 5, np.log1p(size / n) / 2, np.log1p(n / max(len(lines), 1)) / 4]
    return np.concatenate([np.sqrt(np.maximum(shares, 0)), np.sqrt(marks), lengths, [0.0 if words else 1.0]])


N_FEATURES = len(features(""))


@dataclass
class Model:
    """A small neural network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Model:
    """Minimise the non-negative positive-unlabelled risk with Adam.

    With the logistic loss l(z) = log(1 + exp(-z)), the risk is prior * E_good[l(z)] +
    max(0, E_unlabelled[l(-z)] - prior * E_good[l(-z)]).  A batch in which the second part is negative takes
    a step that raises it again.
    """
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    model = Model(mean, scale, [rng.normal(0, 0.3, (good.shape[1], hidden)), np.zeros(hidden),
                                rng.normal(0, 0.1, hidden), np.zeros(1)])
    norm = [np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled)]
    first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    batches = max(1, max(map(len, norm)) // 512)
    step = 0
    for _ in range(epochs):
        parts = [np.array_split(x[rng.permutation(len(x))], min(batches, len(x))) for x in norm]
        for i in range(batches):
            p, u = (part[i % len(part)] for part in parts)
            x = np.concatenate([p, u])
            w1, b1, w2, b2 = model.layers
            h = np.tanh(x @ w1 + b1)
            z = h @ w2 + b2
            loss_bad = np.logaddexp(0, z)
            sure = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            k = len(p)
            rest = loss_bad[k:].mean() - prior * loss_bad[:k].mean()
            as_bad = np.concatenate([-prior * sure[:k] / k, sure[k:] / len(u)])
            if rest >= 0:
                slope = as_bad
                slope[:k] += prior * (sure[:k] - 1) / k
            else:
                slope = -as_bad
            back = slope[:, None] * w2 * (1 - h * h)
            step += 1
            for j, g in enumerate([x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True)]):
                g = g + decay * model.layers[j]
                first[j] = 0.9 * first[j] + 0.1 * g
                second[j] = 0.999 * second[j] + 0.001 * g * g
                move = first[j] / (1 - 0.9**step) / (np.sqrt(second[j] / (1 - 0.999**step)) + 1e-8)
                model.layers[j] = model.layers[j] - rate * move
        rate *= 0.96
    return model


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, estimated without any bad label.

    A classifier of one half of the texts scores the other.  Above a high enough score nearly all unlabelled texts are good,
    and there the shares of unlabelled and of good texts are in the ratio sought.  The score is the one with the lowest
    upper bound of this ratio, as in Garg et al., "Mixture Proportion Estimation and PU Learning" (NeurIPS 2021).
    """
    model = fit(good[::2], unlabelled[::2], 0.5)
    p, u = (np.sort(model.logits(x[1::2] if len(x) > 1 else x)) for x in (good, unlabelled))
    above = lambda x: 1 - np.searchsorted(x, p) / len(x)
    doubt = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (p, u))
    best = np.argmin((above(u) + doubt) / above(p))
    return float(above(u)[best] / above(p)[best])


def _with_features(docs: DataFrame, keep: str) -> DataFrame:
    """(``keep``, x) of documents (keep, text); x holds the features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], names=[keep, "x"])

    return docs.mapInArrow(run, f"{keep} int, x array<double>")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, prior: float | None = None) -> Model | None:
    """Fit the classifier on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    At most ``sample_rows`` trusted good texts and as many unlabelled ones are used, chosen by a hash of the
    id, so the fit is repeatable and its data fit one machine at any corpus size.  ``prior`` is the share of
    good texts in the corpus; by default it is estimated from the good and the unlabelled texts.  Labels of bad
    texts aren't needed and not used.  Returns None if there are no good texts to learn from.
    """
    ids = docs.select(F.col("doc_id").alias("id")).where("id IS NOT NULL")
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.min("quality").alias("quality")
    )
    marked = ids.join(marks, "id")
    by_chance = F.xxhash64("id", F.lit("quality sample"))
    good = marked.where("quality = 1").select("id", F.lit(1).alias("good")).orderBy(by_chance, "id").limit(sample_rows)
    any_text = ids.select("id", F.lit(0).alias("good")).orderBy(by_chance, "id").limit(sample_rows)
    chosen = F.broadcast(good.union(any_text))  # at most 2 * sample_rows ids
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(chosen, "id").select("good", "text")
    rows = _with_features(texts, "good").toArrow()
    is_good = rows.column("good").to_numpy() == 1
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    if not is_good.any() or is_good.all():
        return None
    if prior is None:
        prior = class_prior(x[is_good], x[~is_good])
    return fit(x[is_good], x[~is_good], min(max(prior, 0.01), 0.99))


def with_score(docs: DataFrame, model: Model | None, name: str = "score") -> DataFrame:
    """Every row of ``docs`` with its score: from 0 to 1, higher for good texts.  Null texts count as
    empty.  Without a model every score is 0.5."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model is not None and batch.num_rows:
                scores = model.scores(np.array([features(t.as_py()) for t in batch.column(at)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _learned(docs: DataFrame, labels: DataFrame, sample_rows: int) -> Model | None:
    """The model of the documents outside the held-out fifth."""
    seen = F.coalesce(~held_out(), F.lit(True))
    return train(docs.select("doc_id", "text").where(seen), labels.where(seen), sample_rows)


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Train on the documents outside the held-out fifth, then score all of them.

    Returns (doc_id, held_out, score, predicted), one row per input row; ``predicted`` is 1 from a score of
    ``keep_from`` on.  Rows with a null id are scored and not held out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_score(rows, _learned(docs, labels, sample_rows)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents whose score reaches ``keep_from``, unchanged.  Each row is judged by its own text, whatever its id."""
    scored = with_score(docs, _learned(docs, labels, sample_rows), "__score")
    return scored.where(F.col("__score") >= keep_from).drop("__score")
