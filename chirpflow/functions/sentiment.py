"""Lexicon sentiment: polarity and subjectivity of cleaned text.

Method: lexicon averaging with intensifiers and negation.  Tokens are the
lower-cased ``[a-z]+('[a-z]+)?`` runs of cleaned text.  For each token of kind
``term``: when the token before it is a ``modifier``, both scores are
multiplied by its intensity and clamped (polarity to [-1, 1], subjectivity to
[0, 1]); when a ``negator`` comes just before the term, or just before that
modifier, polarity is multiplied by -0.5.  The scores are the averages over
term tokens; no term gives (0.0, 0.0); null text gives nulls.

The lexicon is a table.  Its words are ASCII-stripped like the text (the word
that was already ASCII wins a collision).  A lexicon is small and bounded, so
it is inlined as a literal map after a size check and the whole score is one
left-to-right fold per row: no shuffle, no Python, and it works on streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.functions.text import NON_ASCII, score_tokens

# Largest lexicon inlined into the plan as a literal map.
LEXICON_LITERAL_LIMIT = 50_000

NEGATION_FACTOR = -0.5

_ENTRY_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])


def normalise_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per ASCII-stripped, lower-cased token.

    When two words strip to the same token, the word that was already ASCII
    wins; between two non-ASCII words the smaller one wins, so the choice is
    deterministic.
    """
    token = F.regexp_replace(F.lower(F.col("word")), F.lit(NON_ASCII), F.lit(""))
    ranked = (
        lexicon.where(F.col("word").isNotNull())
        .withColumn("token", token)
        .where(F.col("token") != "")
        .withColumn("_rank", F.row_number().over(
            Window.partitionBy("token").orderBy(
                (F.col("token") != F.lower(F.col("word"))).cast("int"), F.col("word"))))
    )
    return ranked.where(F.col("_rank") == 1).select(
        "token", "kind", "polarity", "subjectivity", "intensity")


@dataclass(frozen=True)
class Lexicon:
    """A size-checked lexicon, ready to score columns with."""

    entries: tuple  # (token, kind, polarity, subjectivity, intensity)

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = LEXICON_LITERAL_LIMIT) -> "Lexicon":
        norm = normalise_lexicon(lexicon)
        # The size check runs before anything is brought to the driver.
        n = norm.count()
        if n > limit:
            raise ValueError(
                f"lexicon has {n} tokens, above the inline limit of {limit}; "
                "score with operators.scoring.score_by_join instead")
        rows = norm.orderBy("token").collect()
        return cls(tuple((r.token, r.kind, float(r.polarity), float(r.subjectivity),
                          float(r.intensity)) for r in rows))

    @staticmethod
    def _map(entries) -> Column:
        if not entries:
            return F.create_map().cast(T.MapType(T.StringType(), _ENTRY_TYPE))
        keys = F.array(*[F.lit(e[0]) for e in entries])
        values = F.array(*[
            F.struct(F.lit(e[1]).alias("kind"), F.lit(e[2]).alias("polarity"),
                     F.lit(e[3]).alias("subjectivity"), F.lit(e[4]).alias("intensity"))
            for e in entries])
        return F.map_from_arrays(keys, values)

    def map_column(self) -> Column:
        """token -> struct(kind, polarity, subjectivity, intensity)."""
        return self._map(self.entries)

    def lookup(self, token: Column) -> Column:
        """The token's entry, or null.

        A literal map is searched key by key, so the entries are split by
        first letter: one short search picks the letter, a second the token.
        """
        by_letter: dict[str, list] = {}
        for e in self.entries:
            by_letter.setdefault(e[0][:1], []).append(e)
        if not by_letter:
            return F.lit(None).cast(_ENTRY_TYPE)
        outer = F.map_from_arrays(F.array(*[F.lit(k) for k in sorted(by_letter)]),
                                  F.array(*[self._map(by_letter[k]) for k in sorted(by_letter)]))
        return F.try_element_at(F.try_element_at(outer, F.substring(token, 1, 1)), token)

    def scores(self, cleaned: Column) -> Column:
        """struct(polarity, subjectivity) of cleaned text."""
        return sentiment_scores(cleaned, self.lookup)


def _is(entry: Column, kind: str) -> Column:
    return F.coalesce(entry.getField("kind") == F.lit(kind), F.lit(False))


def sentiment_scores(cleaned: Column, lookup) -> Column:
    """Fold over the tokens once, carrying the two previous lexicon entries.

    ``lookup`` maps a token column to its lexicon entry (or null).
    """
    tokens = score_tokens(cleaned)
    null_entry = F.lit(None).cast(_ENTRY_TYPE)
    start = F.struct(
        null_entry.alias("p1"), null_entry.alias("p2"),
        F.lit(0.0).alias("sp"), F.lit(0.0).alias("ss"), F.lit(0).alias("n"))

    def step(acc: Column, entry: Column) -> Column:
        p1, p2 = acc.getField("p1"), acc.getField("p2")
        after_modifier = _is(p1, "modifier")
        factor = F.when(after_modifier, p1.getField("intensity")).otherwise(F.lit(1.0))
        pol = F.least(F.greatest(entry.getField("polarity") * factor, F.lit(-1.0)), F.lit(1.0))
        subj = F.least(F.greatest(entry.getField("subjectivity") * factor, F.lit(0.0)), F.lit(1.0))
        negated = F.when(after_modifier, _is(p2, "negator")).otherwise(_is(p1, "negator"))
        pol = F.when(negated, pol * F.lit(NEGATION_FACTOR)).otherwise(pol)
        term = _is(entry, "term")
        return F.struct(
            entry.alias("p1"), p1.alias("p2"),
            (acc.getField("sp") + F.when(term, pol).otherwise(F.lit(0.0))).alias("sp"),
            (acc.getField("ss") + F.when(term, subj).otherwise(F.lit(0.0))).alias("ss"),
            (acc.getField("n") + term.cast("int")).alias("n"))

    def finish(acc: Column) -> Column:
        n = acc.getField("n")
        return F.struct(
            F.when(n == 0, F.lit(0.0)).otherwise(acc.getField("sp") / n).alias("polarity"),
            F.when(n == 0, F.lit(0.0)).otherwise(acc.getField("ss") / n).alias("subjectivity"))

    # One map lookup per token, then one fold over the looked-up entries.
    entries = F.transform(tokens, lookup)
    folded = F.aggregate(entries, start, step, finish)
    empty = F.struct(F.lit(None).cast("double").alias("polarity"),
                     F.lit(None).cast("double").alias("subjectivity"))
    return F.when(cleaned.isNull(), empty).otherwise(folded)
