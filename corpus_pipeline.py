"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order.  Each works on all that the one before it kept, is
written as Parquet in the session's shared folder and read back, so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import grades, jobs, packing, repeats, rules, simhash
from chirpflow.session import new_run_dir


def with_packed_columns(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` as ``text`` and all else in ``doc``, and how to select its columns again.

    So an operator's results can't replace columns of the same name.
    """
    others = [c for c in docs.columns if c != "text"]
    columns = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return docs.select("text", F.struct(*others).alias("doc")), columns


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the weighed quality rules reject."""
    packed, columns = with_packed_columns(docs)
    return rules.judge_quality(packed).where("kept").select(*columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic or poor than good.

    The classifier learns from the labelled documents of the whole table.
    """
    model = grades.fit_grades(jobs.documents(spark, sf_dir), jobs.graded_labels(spark, sf_dir))
    packed, columns = with_packed_columns(docs)
    return grades.grade_documents(packed, model, least=2).where(
        "tail_probability >= 0.5").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group with near-equal SimHash."""
    return simhash.keep_one_of_each(docs, max_distance=2, shingle=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts words out of texts that occur earlier in a run of 20 words.

    Texts become their remaining words, one space apart; a text may become empty.
    """
    cut = repeats.remove_repeats(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"),
                                  jobs.PACKING_END_ID)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
