"""Graded text quality by ordinal regression with ordered thresholds.

All grades share one weight for each hashed token; a text's score is the sum over
its distinct tokens, and the chance that its grade is at least k is the logistic
function of the score less the k-th threshold (McCullagh, "Regression Models for
Ordinal Data", 1980).

Weights only speak against a text, so one made of unknown tokens would look perfect.  The
chances of a text therefore shrink as far as fewer of its tokens are known than is usual for texts
of the best grade.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import add_columns

#: Number of weights.
BUCKETS = 1 << 20
#: Labelled texts that a model is fitted to, at most.
MAX_LABELLED = 12_000
#: A feature has a weight if so many of them hold it and if its chi-squared
#: statistic against the grades is so high: chance words are left out.
LEAST_TEXTS, LEAST_CHI_SQUARED = 4, 20.0
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
#: A beginning of so many bytes counts where so many distinct tokens share it,
#: which tells an inflected word from chance.
STEM_BYTES, STEM_TOKENS = 5, 3


def features(text: str | None) -> list[int]:
    """Buckets of a text's distinct tokens (runs of letters and digits, runs of marks),
    of beginnings that several of them share, and of having a line twice."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    found = set(TOKEN.findall(data))
    stems = Counter([x[:STEM_BYTES] for x in found if len(x) >= STEM_BYTES])
    lines = [x for x in data.split(b"\n") if x]
    return [crc32(x) % BUCKETS for x in found] + [
        crc32(x + b"-") % BUCKETS for x, n in stems.items() if n >= STEM_TOKENS] + [
        crc32(b"\n") % BUCKETS] * (len(set(lines)) < len(lines))


#: All but this share of the texts of the best grade have as many known tokens as is usual.
UNUSUAL = 0.01


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray
    #: Buckets that several labelled texts hold, and the usual share of them in a text.
    known: np.ndarray
    usual: float

    def tails(self, text: str | None) -> np.ndarray:
        """Chances that the grade is at least 1, 2, ...; none for a text without tokens."""
        found = features(text)
        if not found:
            return np.zeros(len(self.thresholds))
        familiar = min(1.0, self.known[found].mean() / self.usual) if self.usual else 1.0
        return familiar / (1 + np.exp(self.thresholds - self.weights[found].sum()))


def tell_grades(flat: np.ndarray, its_grade: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Which buckets are spread over the grades as chance would hardly spread them."""
    total = np.bincount(flat, minlength=BUCKETS)
    chi_squared = np.zeros(BUCKETS)
    for grade, size in enumerate(np.bincount(grades)):
        seen = np.bincount(flat[its_grade == grade], minlength=BUCKETS)
        expected = total * (size / len(grades))
        rest = np.maximum(size - expected, 1e-9)
        chi_squared += (seen - expected) ** 2 * (1 / np.maximum(expected, 1e-9) + 1 / rest)
    return (total >= LEAST_TEXTS) & (chi_squared >= LEAST_CHI_SQUARED)


def fit_weights(rows: list[list[int]], grades: np.ndarray, rounds: int = 300,
                decay: float = 1e-5) -> GradeModel:
    """Maximum likelihood with a penalty on the weights, by Adam over all rows.

    No weight is above zero: a long text can't make up for a telling word by
    its many harmless ones, and a short text isn't held back by having few.
    """
    levels = int(grades.max()) if len(grades) else 1
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    flat = np.concatenate([np.array(r, np.int64) for r in rows]) if rows else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    telling = tell_grades(flat, grades[owner], grades)[flat]
    known = np.bincount(flat, minlength=BUCKETS) > 1
    shares = np.bincount(owner, known[flat], len(rows)) / np.maximum(sizes, 1)
    best = shares[grades == levels]
    used, place = np.unique(flat[telling], return_inverse=True)
    owner = owner[telling]
    # Thresholds start at the logits of the observed shares of grades.
    share = [(np.mean(grades >= k) if len(grades) else 0.5) for k in range(1, levels + 1)]
    share = np.clip(share, 0.01, 0.99)
    x = np.concatenate([np.zeros(len(used)), np.log((1 - share) / share)])
    first, second = np.zeros_like(x), np.zeros_like(x)
    edges = np.full((len(rows), 1), np.inf)
    for t in range(1, rounds + 1):
        w, cut = x[:-levels], np.sort(x[-levels:])
        score = np.bincount(owner, w[place], len(rows))
        up = np.hstack([edges, score[:, None] - cut, -edges])
        tail = 1 / (1 + np.exp(-np.clip(up, -30, 30)))
        tail[:, 0], tail[:, -1] = 1, 0
        at = np.arange(len(rows))
        low, high = tail[at, grades], tail[at, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = (slope_low - slope_high) / max(1, len(rows))
        by_cut = np.zeros((len(rows), levels + 2))
        by_cut[at, grades] -= slope_low
        by_cut[at, grades + 1] += slope_high
        slope = np.concatenate([np.bincount(place, by_score[owner], len(used)) - decay * w,
                                by_cut[:, 1:-1].sum(axis=0) / max(1, len(rows))])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        x = x + 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        x[:-levels] = np.minimum(x[:-levels], 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = x[:-levels]
    return GradeModel(weights, np.sort(x[-levels:]), known, float(np.quantile(best, UNUSUAL)) if len(best) else 0.0)


def fit_grades(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id",
               text: str = "text", max_labelled: int = MAX_LABELLED) -> GradeModel:
    """Fits a model to ``ratings`` (``id_column``, ``grade`` from 0) of texts in ``docs``.

    Ratings without an id or a grade are left out.  Of more than ``max_labelled``
    ratings, those with the lowest hashes of their ids are used.
    """
    some = (ratings.select(F.col(id_column).alias("rated"), F.col("grade").cast("int")).dropna()
            .orderBy(F.xxhash64("rated"), "rated", "grade").limit(max_labelled))
    rated = docs.select(id_column, text).join(
        F.broadcast(some), F.col(id_column) == F.col("rated"))  # at most max_labelled rows
    rows = add_columns(rated, text, "buckets array<int>",
                       lambda: lambda texts: ((features(t),) for t in texts), ["grade"]).toArrow()
    return fit_weights([np.array(x) for x in rows["buckets"].to_pylist()],
                       np.array(rows["grade"].to_pylist(), dtype=np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, least: int, text: str = "text",
                    keep=None) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, the chance that the
    grade is ``least`` or more.  A null or empty text has no chance of any grade but 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights

    def start():
        known = shared.value

        def compute(texts):
            for tails in map(known.tails, texts):
                yield float(tails.sum()), float(tails[min(least, len(tails)) - 1])

        return compute

    return add_columns(docs, text, "expected_grade double, tail_probability double", start, keep)
