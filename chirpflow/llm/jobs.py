"""Jobs over a folder of tables: each applies one operator to all ``documents``.

A job takes the session and the folder that holds ``documents.parquet`` and, for the
quality classifier, ``labels.parquet``.  Tokenizer files are read from the folder
named in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import (alignment, byte_pairs, grades, languages, licences, packing, pieces,
                           repeats, rules, simhash, sketches, token_files)
from chirpflow.session import new_run_dir

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID, PACKING_END_ID = 1, 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document, and the families they name."""
    return licences.scan_licences(documents(spark, data_dir), keep=["doc_id"]).withColumn(
        "families", F.array_sort(F.array_distinct("licences.family")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the model never saw, by a checksum of the id.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(documents(spark, data_dir), model, keep=["doc_id", "text"])
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur earlier in a run of 20, and a digest of the rest."""
    return repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"), "repeats")


def graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings from the labels: 0 for toxic texts, 1 for other poor ones, 2 for good ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.expr(
        "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end as grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and its chance of the best grade, as in training."""
    docs = documents(spark, data_dir)
    model = grades.fit_grades(docs, graded_labels(spark, data_dir))
    return grades.grade_documents(docs, model, least=2, keep=["doc_id"]).withColumn(
        "kept", F.col("tail_probability") >= 0.5)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files and reports what the files hold."""
    docs = documents(spark, data_dir)
    files = token_files.write_token_files(docs, new_run_dir(spark, "token-files"),
                                          tokenizer_file("word_bpe_49k.json"), FILE_END_ID)
    stored = token_files.read_token_files(spark, files, docs.schema["doc_id"].dataType)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.group_near_duplicates(documents(spark, data_dir), max_distance=2, shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, weighed votes and verdict of the quality rules for each document."""
    return rules.judge_quality(documents(spark, data_dir), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_probability")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 ids."""
    packed = packing.pack_documents(documents(spark, data_dir),
                                    tokenizer_file("word_bpe_49k.json"), PACKING_END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of each document and of an edited copy, and how alike they are."""
    compared = sketches.compare_edits(documents(spark, data_dir))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                           sketches.as_text(F.col("sketch")).alias("fingerprint"),
                           sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                           "near_edited", "near_next")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document as a digest, and one of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(documents(spark, data_dir), ranks, keep=["doc_id"])
    return byte_pairs.decode_texts(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    return alignment.align_tokenizers(
        documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
