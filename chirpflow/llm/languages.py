"""The languages of a text as a mixture, by expectation-maximisation.

Each language gives every letter trigram a probability, learned from texts whose
language is known.  A text is a mixture of languages; their shares are estimated by
expectation-maximisation, and a language stays in the mixture only if the
likelihood it adds outweighs a penalty that grows with the logarithm of the length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import add_columns

#: Trigrams fall into so many buckets.
BUCKETS = 1 << 16
#: Expected number of labelled texts that a model learns from, for each language.
TEXTS_PER_LANGUAGE = 3_000
#: Log-likelihood that another language must add, for each unit of log(length).
#: Neighbouring trigrams share letters, so it is more than half a unit.
PENALTY = 3.0
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> np.ndarray:
    """Bucket of each trigram of the lower-cased letters, words apart by a space."""
    letters = NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
    mixed = (mixed ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """``chances`` has a row for each bucket and a column for each language."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Share of each language found in the text; empty without a letter."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return {}
        grams = trigrams(text)
        chances = self.chances[grams]
        logs = np.log(chances).sum(axis=0)
        one = int(np.argmax(logs))
        penalty = PENALTY * np.log(len(grams) + 1)
        # The likelihood is concave in the shares: this bounds what others can add.
        ratio = (chances / chances[:, one:one + 1]).mean(axis=0)
        if len(grams) * np.log(ratio.max()) <= penalty:
            return {self.languages[one]: 1.0}
        active, best = [one], (logs[one], np.ones(1))
        others = sorted(set(range(len(self.languages))) - {one}, key=lambda k: -ratio[k])
        for k in others:
            shares, total = expect(chances[:, [*active, k]])
            if total - best[0] > penalty:
                active, best = [*active, k], (total, shares)
        return {self.languages[k]: float(s) for k, s in zip(active, best[1], strict=True)}


def expect(chances: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares that make trigrams with these chances most likely, and the log-likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds):
        new = shares * (chances / (chances @ shares)[:, None]).mean(axis=0)
        moved, shares = np.abs(new - shares).max(), new
        if moved < 1e-3:
            break
    return shares, float(np.log(chances @ shares).sum())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learns trigram chances from texts with a language; rows without either are left out.

    A language with more than ``texts_per_language`` texts is learned from about
    as many, drawn by a hash of the text; repeated texts are in or out together.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    rates = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, texts_per_language / sizes[k]))])
    draw: Column = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang_, text_ in zip(batch.column(1).to_pylist(), batch.column(0), strict=True):
                if lang_ not in totals:
                    totals[lang_] = np.zeros(BUCKETS, np.int64)
                totals[lang_] += np.bincount(trigrams(text_.as_py()), minlength=BUCKETS)
        for lang_, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang_] * len(seen), "gram": seen, "n": counts[seen]})

    rows = (known.where(draw < rates[F.col("lang")])
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), 0.1)
    counts[rows["gram"], rows["lang"].map(languages.index).astype(int)] += rows["n"]
    return LanguageModel(languages, (counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       keep=None) -> DataFrame:
    """``docs`` with ``languages`` (a map from language to share), the largest as
    ``lang_pred`` and its share as ``score``.

    A null text and one without a letter have no languages, ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size for each language

    def start():
        known = shared.value

        def compute(texts):
            for found in map(known.mixture, texts):
                best = max(found, key=found.get, default=UNKNOWN)
                yield list(found.items()), best, min(1.0, found.get(best, 0.0))

        return compute

    return add_columns(docs, text, "languages map<string, double>, lang_pred string, score double",
                       start, keep)
