"""Texts that several statuses share, on rows with gaps and repeats."""

from chirpflow.plans import reports
from helpers import status, statuses_df


def timeless(row):
    return (row[0], None, *row[2:])


def test_exact_duplicate_texts(spark, tmp_path):
    late = "2026-04-02 10:00:00"
    rows = [
        status("10", "hola @ana", user_id="a"), status("9", "hola", user_id="b"),
        status("8", "hola", user_id="a", created_at=late), status("8", "hola", user_id="a", created_at=late),
        status("1", "Hola", user_id="a"), status("1", "Hola", user_id="b"),  # one id, two authors
        status("20", "x", user_id=None), status("21", "x", user_id=None, created_at=late),
        status("30", "y"), timeless(status("31", "y")), status("31", "y"),
        status("40", None), status("41", None), status("42", ""), status("43", ""),
        status("44", "😀"), status("45", "😀"),
        status(None, "z"), status("50", "z", created_at=late), status("51", "z", created_at=late),
    ]
    statuses_df(spark, rows).repartition(3).write.parquet(f"{tmp_path}/statuses.parquet")
    got = reports.exact_duplicate_texts(spark, str(tmp_path))
    assert got.columns == ["cleaned_tweet", "statuses", "authors", "first_id"]
    assert {tuple(r) for r in got.collect()} == {
        ("hola", 3, 2, "9"), ("x", 2, 0, "20"), ("y", 2, 1, "31"), ("z", 2, 1, None)}


def test_a_status_is_copied_for_its_id_and_its_author_only(spark, tmp_path):
    statuses_df(spark, [status()]).write.parquet(f"{tmp_path}/statuses.parquet")
    node = reports.exact_duplicate_texts(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Expand":
        node = node.children().head()
    assert node.projections().size() == 2
