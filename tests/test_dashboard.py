"""Dashboard jobs against plain Python over whole tables."""

import datetime as dt
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import campaigns, intervals
from chirpflow.operators.labels import majority_labels
from chirpflow.plans import dashboard, enrich, reports, topic
from chirpflow.plans.common import lexicon, statuses, table

UTC = dt.timezone.utc


def utc(time):
    return time.astimezone(UTC)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dashboard_totals(spark, folder):
    keywords = reports.tracked_keywords(spark, folder)
    rows = reports.scored(reports.dedupe_statuses(spark, folder), lexicon(spark, folder))
    hits = [F.when(F.col("text").rlike(reports.filters.keyword_pattern([k])), k) for k in keywords]
    groups = defaultdict(list)
    for r in rows.withColumn("hits", F.array_compact(F.array(*hits))).where("size(hits) > 0").collect():
        day = utc(r.created_at).date()
        for by_day, by_keyword, by_lang in product([True, False], repeat=3):
            for k in r.hits if by_keyword else [None]:
                groups[by_day, by_keyword, by_lang, day if by_day else None, k,
                       r.lang if by_lang else None].append(r)
    got = {tuple(r)[:6]: r for r in dashboard.dashboard_totals(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, found in groups.items():
        scores = [r.polarity for r in found if r.polarity is not None]
        assert tuple(got[key])[6:9] == (
            len(found), len({r.user.id_str for r in found}),
            sum((r.retweet_count or 0) + (r.favorite_count or 0) for r in found))
        assert got[key].avg_polarity == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def runs(spark, folder, seconds):
    starts = {utc(r.event_time) for r in topic.control_run_schedule(spark, folder).collect()}
    return [(s, s + dt.timedelta(seconds=seconds)) for s in sorted(starts)]


@pytest.mark.parametrize("seconds", [5000, 90_000])
def test_collection_coverage(spark, folder, seconds):
    active = runs(spark, folder, seconds)
    seen, caught = defaultdict(set), defaultdict(set)
    tracked = reports.filters.filter_track(reports.filters.filter_language(statuses(spark, folder)))
    for r in tracked.select("id_str", "created_at").collect():
        t = utc(r.created_at)
        seen[t.date()].add(r.id_str)
        if any(a <= t < b for a, b in active):
            caught[t.date()].add(r.id_str)
    got = dashboard.collection_coverage_by_day(spark, folder, seconds).collect()
    assert {r.day: (r.statuses, r.caught) for r in got} == {d: (len(seen[d]), len(caught[d])) for d in seen}
    for r in got:
        low = dt.datetime.combine(r.day, dt.time(), UTC)
        high, covered, at = low + dt.timedelta(days=1), 0.0, low
        for a, b in active:
            a, b = max(a, at), min(b, high)
            if a < b:
                covered, at = covered + (b - a).total_seconds(), b
        assert r.covered_seconds == pytest.approx(covered) and r.caught_share == r.caught / r.statuses


@pytest.mark.parametrize(("seconds", "least"), [(5000, 60), (90_000, 600)])
def test_collection_outages(spark, folder, seconds, least):
    spans = []
    for a, b in runs(spark, folder, seconds):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = b
        else:
            spans.append([a, b])
    receipts = sorted({utc(r.collected_at) for r in statuses(spark, folder).select("collected_at").collect()})
    expected = []
    for a, b in spans:
        cuts = [a, *(t for t in receipts if a <= t < b), b]
        expected += [(x, y, (y - x).total_seconds(), y != b) for x, y in zip(cuts, cuts[1:], strict=False)
                     if (y - x).total_seconds() >= least]
    got = dashboard.find_collection_outages(spark, folder, seconds, least).orderBy("gap_start").collect()
    assert [(utc(r.gap_start), utc(r.gap_end), r.seconds, r.resumed) for r in got] == expected


def test_touching_runs_and_events_on_borders(spark):
    base = dt.datetime(2026, 4, 1, 23, 59, 50, tzinfo=UTC)

    def at(*seconds):
        return spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in seconds], "t timestamp")

    spans = intervals.merged_spans(at(0, 3, 10, 20, 31), F.col("t"), 10)
    start = int(base.timestamp()) * intervals.SECOND
    assert sorted(((r.span_start - start) / 1e6, (r.span_end - start) / 1e6) for r in spans.collect()) == [
        (0, 30), (31, 41)]
    marked = intervals.mark_active(at(-1, 0, 29.5, 30, 31, 41), F.col("t"), spans, "active", 10)
    assert sorted((utc(r.t) - base).total_seconds() for r in marked.where("active").collect()) == [0, 29.5, 31]
    # An event where a span ends is outside it; one where it starts cuts nothing off.
    pieces = intervals.silent_pieces(spans, at(0, 12, 30, 31), F.col("t"), 5).collect()
    assert sorted(((utc(r.gap_start) - base).seconds, (utc(r.gap_end) - base).seconds, r.resumed)
                  for r in pieces) == [(0, 12, True), (12, 30, False), (31, 41, False)]


def test_suggested_terms(spark, folder):
    value = {"negative": -1, "neutral": 0, "positive": 1}
    labels = {r.id_str: value[r.label] for r in majority_labels(table(spark, folder, "annotations")).collect()
              if r.label in value}
    known = {e[0] for e in lexicon(spark, folder).entries}
    words, authors = defaultdict(set), defaultdict(set)
    cleaned = statuses(spark, folder).select("id_str", "user.id_str", F.explode_outer(
        reports.score_tokens(reports.clean_text(reports.strip_non_ascii("text"))))).toDF("id", "author", "word")
    for r in cleaned.collect():
        if r.id in labels:
            authors[r.id].add(r.author)
            words[r.id] |= {r.word} - known - {None}
    held = defaultdict(lambda: defaultdict(dict))
    for i, found in words.items():
        for word, author in product(found, authors[i]):
            held[word][author][i] = labels[i]
    expected = {}
    for word, by_author in held.items():
        if len(by_author) >= 3:
            means = [sum(v.values()) / len(v) for v in by_author.values()]
            shares = [sum(map(abs, v.values())) / len(v) for v in by_author.values()]
            expected[word] = (len(by_author), len({i for v in by_author.values() for i in v}),
                              pytest.approx(sum(means) / len(means)), pytest.approx(sum(shares) / len(means)))
    got = {r.word: tuple(r)[1:] for r in dashboard.suggest_lexicon_terms(spark, folder, 3).collect()}
    assert expected and got == expected


def expected_groups(posts, least):
    texts = defaultdict(set)
    for user, text in posts:
        texts[user].add(text)
    links = defaultdict(set)
    for a, b in combinations(texts, 2):
        if len(texts[a] & texts[b]) >= least:
            links[a].add(b)
            links[b].add(a)
    rows = set()
    for user in links:
        group, todo = set(), [user]
        while todo:
            at = todo.pop()
            if at not in group:
                group.add(at)
                todo += links[at]
        rows.add((user, min(group), len(group), len(links[user])))
    return rows


@pytest.mark.parametrize("least", [1, 2, 3])
def test_coordinated_accounts(spark, least):
    # Made up for the test: 400 accounts post one text, some in groups of others.
    posts = [(f"u{i}", "everybody") for i in range(400)]
    posts += [(f"u{i}", f"text {i // 4 + j}") for i in range(0, 160, 2) for j in range(i % 5)]
    posts += [(f"u{i}", "second") for i in range(0, 400, 40)] + [("u1", "own"), ("u1", "own")]
    frame = spark.createDataFrame([*posts, (None, "everybody")], "user_id string, text string")
    if least == 1:
        posts, frame = posts[400:], frame.where("text != 'everybody'")
    got = campaigns.coordinated_accounts(frame, least).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected_groups(posts, least)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_linked_pairs_share_enough_texts(spark, least):
    # Made up for the test: each letter is a text, the most common first.
    order = {"a": "vwxyz", "b": "wxz", "c": "vx", "d": "vwy"}
    placed = [(user, text, i + 1) for user, texts in order.items() for i, text in enumerate(texts)]
    got = campaigns.linked_pairs(
        spark.createDataFrame(placed, "user_id string, text string, place int"), least).collect()
    assert sorted(map(tuple, got)) == [
        (a, b) for a, b in combinations(order, 2) if len(set(order[a]) & set(order[b])) >= least]


def test_coordinated_accounts_of_the_tables(spark, folder):
    cleaned = enrich.clean_status_text(spark, folder)
    assert cleaned.columns == ["id_str", "cleaned_tweet"]
    raw = statuses(spark, folder).select("text", "user.id_str", reports.clean_text(
        reports.strip_non_ascii("text")).alias("cleaned")).collect()
    posts = [(r.id_str, r.cleaned) for r in raw if r.cleaned and not r.text.startswith("RT @")]
    got = dashboard.coordinated_accounts(spark, folder).collect()
    assert {(r.user_id, r.group_id, r.accounts, r.linked) for r in got} == expected_groups(posts, 2)
    assert len({r.user_id for r in got}) == len(got)
