"""How toxic a text is, on an ordered scale, by cumulative-link regression over its words.

One set of word weights serves all thresholds between grades: the chance that a text lies above
threshold ``k`` is the logistic function of its weighted words less ``cuts[k]``. Words count by
their share of the text, so a text isn't more toxic for being longer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
BATCH_TEXTS = 500


@dataclass(frozen=True)
class SeverityModel:
    """Weights of words and the cuts between grades."""

    weights: dict[str, float]
    cuts: tuple[float, ...]

    def score(self, shares: dict[str, float]) -> float:
        return sum(self.weights[w] * share for w, share in shares.items())

    def above(self, score: float) -> list[float]:
        """The chance that a text lies above each threshold."""
        return [1 / (1 + np.exp(min(cut - score, 700))) for cut in self.cuts]


def terms(words: list[str]) -> Iterator[str]:
    """The words themselves, and the beginnings that inflected forms of a word share."""
    return chain(words, [word[:STEM] + "*" for word in words if len(word) > STEM])


def term_shares(text: str | None, known: dict[str, object]) -> dict[str, float]:
    """How often each known term occurs in a hundred words of a text, on a logarithmic scale."""
    words = WORD.findall(text.lower()) if text else []
    return {term: float(np.log1p(100 * n / len(words))) for term, n in Counter(filter(known.__contains__, terms(words))).items()}


def grade_loss(score: np.ndarray, cuts: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances to reach each row's grade and to pass it, and minus the logarithm of their difference, the chance of the grade."""
    bounds = np.r_[-np.inf, cuts, np.inf]
    reach, passed = (1 / (1 + np.exp(np.clip(bounds[grades + k] - score, -500, 500))) for k in (0, 1))
    return reach, passed, -np.log(np.maximum(reach - passed, 1e-300))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, levels: int, ridge: float = 0.1, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered cuts between grades that make the grades most likely (cumulative-link regression).

    A grade's chance is that of passing the cut below it less that of passing the cut above. Newton's
    method, with steps halved until the penalised likelihood grows and the cuts stay in order.
    """
    width, n_cuts = features.shape[1], levels - 1
    penalty = np.r_[np.full(width, ridge), np.full(n_cuts, 1e-3)]
    at = np.r_[np.zeros(width), np.linspace(0, 1, n_cuts)]

    def loss(x: np.ndarray) -> float:
        if (np.diff(x[width:]) <= 0).any():
            return np.inf
        return grade_loss(features @ x[:width], x[width:], grades)[2].sum() + (penalty * x * x).sum() / 2

    now = loss(at)
    for _ in range(rounds):
        reach, passed, _ = grade_loss(features @ at[:width], at[width:], grades)
        chance = np.maximum(reach - passed, 1e-12)
        low, high = reach * (1 - reach), passed * (1 - passed)
        slope, curve = penalty * at, np.diag(penalty)
        slope[:width] += features.T @ (reach + passed - 1)
        curve[:width, :width] += features.T @ (features * (low + high)[:, None])
        for k in range(n_cuts):
            c, above, below = width + k, grades == k + 1, grades == k  # rows whose lower or upper bound is this cut
            slope[c] += (low / chance)[above].sum() - (high / chance)[below].sum()
            curve[c, c] += ((low / chance) ** 2 - (1 - 2 * reach) * low / chance)[above].sum()
            curve[c, c] += ((high / chance) ** 2 + (1 - 2 * passed) * high / chance)[below].sum()
            cross = -features.T @ (low * above + high * below)
            curve[:width, c] += cross
            curve[c, :width] += cross
            if k:
                both = (low * high / chance**2)[below].sum()
                curve[c, c - 1] -= both
                curve[c - 1, c] -= both
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-6 and not loss(at - step) < now:
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        at = at - step
        now = loss(at)
    return at[:width], at[width:]


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample_rows: int = 20_000, words: int = 400) -> SeverityModel:
    """Fit the grades 0 (clean), 1 (toxic) and 2 (severe) on at most ``sample_rows`` labelled texts.

    The features are the ``words`` (or beginnings of words) that best tell toxic from clean texts.
    Labels only say whether a text is toxic; the half of the toxic texts with the larger share of
    those words is severe. Rows without a label or text aren't used. Without both kinds of label the
    model finds nothing toxic.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample_rows))  # two numbers a row
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(sample, "id")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                found: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                    found[int(label > 0)].update({"", *terms(WORD.findall(text.lower()))})
                both = list(found[0].keys() | found[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(both, pa.string()), *(pa.array([found[k][w] for w in both], pa.int64()) for k in (0, 1))],
                                                 ["word", "clean", "toxic"])

    counts = (texts.mapInArrow(present, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.where("word = ''").first()  # every text counts once as the empty word
    if total is None or not total["clean"] or not total["toxic"]:
        return SeverityModel({}, (20.0, 20.0))
    share, other = F.col("toxic") / total["toxic"], F.col("clean") / total["clean"]
    told = F.col("toxic") * F.log((share + 1e-9) / (other + 0.5 / total["clean"]))
    top = counts.where("word <> '' and toxic > 1").where(share > 4 * other).orderBy(told.desc(), "word").limit(words).collect()
    names = {row["word"]: i for i, row in enumerate(top)}
    if not names:
        return SeverityModel({}, (20.0, 20.0))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_shares(text, names) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([[names[w] for w in c] for c in rows], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in rows], pa.list_(pa.float64()))], ["id", "label", "words", "shares"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.mapInArrow(vectors, f"id {kind}, label int, words array<int>, shares array<double>").orderBy("id").toArrow().to_pylist()
    features = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        features[i, row["words"]] = row["shares"]
    toxic = np.array([row["label"] > 0 for row in rows])
    strength = features.sum(axis=1)
    grades = toxic.astype(int) + (toxic & (strength > np.median(strength[toxic])))
    weights, cuts = fit_ordinal(features, grades, 3)
    return SeverityModel({w: float(weights[i]) for w, i in names.items()}, tuple(map(float, cuts)))


def score_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade each whole text: ``id_col, toxic, grade, severity``.

    ``severity`` is the expected grade, ``grade`` the number of thresholds that the text more likely
    passes than not, and ``toxic`` whether that is any. Null and empty texts have no words and are
    clean. Every row gives one row; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [model.above(model.score(term_shares(text.as_py(), model.weights))) if text.is_valid and text.as_py() else [0.0]
                       for text in batch.column("text")]
            grades = [sum(c >= 0.5 for c in row) for row in chances]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([g > 0 for g in grades]), pa.array(grades, pa.int32()),
                                              pa.array([float(sum(row)) for row in chances])], ["id", "toxic", "grade", "severity"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(graded, f"id {kind}, toxic boolean, grade int, severity double").withColumnRenamed("id", id_col)


def remove_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows whose text isn't toxic, with all their columns; nothing is shuffled."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [not text.is_valid or model.above(model.score(term_shares(text.as_py(), model.weights)))[0] < 0.5
                    for text in batch.column(text_col)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
