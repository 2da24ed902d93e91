import corpus_pipeline

from chirpflow.llm import rules


def test_quality_stages_keep_columns_with_names_of_results(spark):
    # Made up for the test: a clean text, junk, and columns named like the counts and verdicts.
    clean = " ".join(f"the harbour{i} of old{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(i, clean if i % 4 else "&&& $$$ " * 40, -7, "v", 0.25, "k") for i in range(40)],
        "doc_id long, text string, n_words int, votes string, quality_probability double, Kept string")
    kept = corpus_pipeline.apply_quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    assert sorted(kept.collect()) == sorted(docs.where("doc_id % 4 > 0").collect())
    judged = rules.judge_quality(docs)
    assert judged.count() == 40 and judged.columns.count("votes") == 1
