"""Document fingerprints as threshold-scaled sketches, in DataFrame functions only.

A sketch keeps every hash of a five-word shingle that lies below a fixed fraction of
the range of hashes, so that its size follows the document's.  Which hashes are kept
doesn't depend on the document: sketches can be merged, and the share of one that
lies in another estimates how much of a short text a long one contains (Irber et al.,
"Lightweight compositional analysis with FracMinHash", 2022).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a shingle, and one hash in so many that is kept.
SHINGLE, ONE_IN = 5, 4
LIMIT = (1 << 63) // ONE_IN
SPACES = r"[ \t\n\x0B\f\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def shingles(text: Column) -> Column:
    """Hashes of all shingles of a text.

    Fewer words than a shingle has count as one, whose hash is above the threshold, as no longer
    text has it; null and texts without a word have none.
    """
    def runs(h: Column) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)]), 1))
        whole = F.array(F.shiftrightunsigned(
            F.aggregate(h, F.lit(0).cast("long"), lambda a, w: F.xxhash64(a, w)), 1).bitwiseOR(F.lit(1 << 62)))
        return F.when(F.size(h) >= SHINGLE, several).when(F.size(h) > 0, whole).otherwise(
            F.array().cast("array<bigint>"))

    return let(F.transform(words_of(text), lambda w: F.xxhash64(w)), runs)


def sketch(text: Column) -> Column:
    """Ascending distinct shingle hashes below the threshold, and always the smallest.

    The smallest tells short texts apart; if it lies above the threshold, it says nothing
    about containment.
    """
    return let(shingles(text), lambda s: let(F.array_min(s), lambda least: F.array_sort(F.array_distinct(
        F.filter(s, lambda x: (x < LIMIT) | (x == least))))))


def containment(part: Column, whole: Column, exact: Column) -> Column:
    """Share of one sketch that lies in another; two empty sketches are alike.

    ``exact`` is used, and computed, only for a short ``part`` without a hash below the threshold.
    """
    return let(F.filter(part, lambda x: x < LIMIT), lambda low: F.when(
        F.size(low) > 0, F.size(F.array_intersect(low, whole)) / F.size(low)).when(
            F.size(part) > 0, exact).when(F.size(whole) > 0, 0.0).otherwise(1.0))


def text_containment(part: Column, whole: Column) -> Column:
    """Share of the distinct shingles of a text that another text has; a text with fewer words
    than a shingle lies in the other as a whole or not at all."""
    def line(text: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(words_of(text), " "), F.lit(" "))

    def share(own: Column) -> Column:
        return F.size(F.array_intersect(own, shingles(whole))) / F.size(own)

    return F.when(F.size(words_of(part)) < SHINGLE, F.contains(line(whole), line(part)).cast("double")).otherwise(
        let(F.array_distinct(shingles(part)), share))


def as_text(hashes: Column) -> Column:
    """A sketch as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(docs: DataFrame, id_column: str, columns: dict[str, Callable[[], Column]],
              text: str = "text") -> DataFrame:
    """``docs`` with ``next_text``, the text of the next larger id, and ``columns``.

    The last document is followed by the first.  ``columns`` are computed in
    turn, and each gives a ``next_`` column too.  Documents are dealt into ranges of
    ids of about equal numbers; the first of a range also goes to the range before it.
    Rows without an id come before all others and follow none.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_column, [k / ranges for k in range(1, ranges)],
                                        max(10_000, 10 * ranges))).first()[0]
    cuts = sorted(set(cuts or []))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    key = F.col(id_column)
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    # Binary search for the number of cuts that are not above the id.
    at = F.aggregate(F.array(*map(F.lit, steps)).cast("array<int>"), F.lit(0), lambda a, step: F.when(
        F.get(bounds, a + step - 1) <= key, a + step).otherwise(a))
    # One row for each range, whatever the number of documents.
    firsts = docs.where(key.isNotNull()).groupBy(at.alias("range")).agg(
        F.min(id_column).alias("id")).orderBy("range").collect()
    before = {r["id"]: p["range"] for r, p in zip(firsts, [*firsts[-1:], *firsts], strict=False)}
    first_of = {r["range"]: r["id"] for r in firsts}
    first = F.get(F.array(*[F.lit(first_of.get(k)) for k in range(len(cuts) + 1)])
                  .cast("array<bigint>"), F.col("_range"))
    goes = F.get(F.array(*[F.lit(before.get(first_of.get(k))) for k in range(len(cuts) + 1)])
                 .cast("array<int>"), F.col("_range"))
    guest = F.struct(F.lit(True).alias("guest"), goes.alias("range"))
    own = F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range"))
    dealt = docs.withColumn("_range", at).withColumn("_place", F.explode(
        F.when(key == first, F.array(own, guest)).otherwise(F.array(own)))).select(
        *docs.columns, F.col("_place.range").alias("_range"), F.col("_place.guest").alias("_guest"))
    row = Window.partitionBy("_range").orderBy("_guest", id_column, text)
    out = dealt.withColumn("next_text", F.lead(text).over(row))
    for name, make in columns.items():
        out = out.withColumn(name, make()).withColumn(f"next_{name}", F.lead(name).over(row))
    return out.where(~F.col("_guest")).drop("_range", "_guest")


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Sketches of all texts, of the same texts with another second half, and their likeness.

    The last half of the characters gives way to the first as many of the next
    document (all, if it has fewer).  Returns the id, ``n_chars``, ``edited_text``,
    ``sketch``, ``edited_sketch``, and the share of the sketch that lies in the edited text's
    (``near_edited``) and in the next document's (``near_next``).  A null text counts
    as an empty one; repeated rows each have their result.
    """
    plain = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = with_next(plain, id_column, {"sketch": lambda: sketch(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return (pairs.withColumn("edited_text", edited)
            .withColumn("edited_sketch", sketch(F.col("edited_text")))
            .select(id_column, F.length("text").cast("long").alias("n_chars"), "edited_text",
                    "sketch", "edited_sketch",
                    containment(F.col("sketch"), F.col("edited_sketch"), text_containment(
                        F.col("text"), F.col("edited_text"))).alias("near_edited"),
                    containment(F.col("sketch"), F.col("next_sketch"), text_containment(
                        F.col("text"), F.coalesce("next_text", F.lit("")))).alias("near_next")))
