"""Cleaning and scoring of every status at one scale, against plain Python."""

import os
import re

import pandas as pd

from chirpflow.plans import enrich

NOISE = re.compile(r"@[A-Za-z0-9]+|[^0-9A-Za-z \t] {33}|\w+://\S+")
TOKEN = re.compile(r"[a-z]+(?:'[a-z]+)?")


def _clean(text):
    if not text:
        return None
    ascii_text = text.encode("ascii", "ignore").decode("ascii")
    return " ".join(NOISE.sub(" ", ascii_text).split())


def _lexicon(path):
    lex = pd.read_parquet(path)
    table = {}
    for row in sorted(lex.itertuples(), key=lambda r: (r.word.lower().encode("ascii", "ignore")
                                                        .decode() != r.word.lower(), r.word)):
        token = row.word.lower().encode("ascii", "ignore").decode("ascii")
        if token and token not in table:
            table[token] = (row.kind, row.polarity, row.subjectivity, row.intensity)
    return table


def _score(cleaned, table):
    if cleaned is None:
        return None, None
    entries = [table.get(t) for t in TOKEN.findall(cleaned.lower())]
    pols, subs = [], []
    for i, e in enumerate(entries):
        if not e or e[0] != "term":
            continue
        p1 = entries[i - 1] if i >= 1 else None
        p2 = entries[i - 2] if i >= 2 else None
        factor = p1[3] if p1 and p1[0] == "modifier" else 1.0
        pol = min(max(e[1] * factor, -1.0), 1.0)
        sub = min(max(e[2] * factor, 0.0), 1.0)
        neg_at = p2 if p1 and p1[0] == "modifier" else p1
        if neg_at and neg_at[0] == "negator":
            pol *= -0.5
        pols.append(pol)
        subs.append(sub)
    if not pols:
        return 0.0, 0.0
    return sum(pols) / len(pols), sum(subs) / len(subs)


def test_every_status_cleaned_and_scored(spark, medium_dir):
    statuses = pd.read_parquet(os.path.join(medium_dir, "statuses.parquet"))
    table = _lexicon(os.path.join(medium_dir, "lexicon.parquet"))
    cleaned = enrich.clean_status_text(spark, medium_dir).collect()
    scored = enrich.score_sentiment(spark, medium_dir).collect()
    expected_clean = sorted((i, c) for i, c in
                            zip(statuses.id_str, (_clean(t) for t in statuses.text)))
    got_clean = sorted((r.id_str, r.cleaned_tweet) for r in cleaned)
    assert got_clean == expected_clean
    expected = sorted((i, *_score(c, table)) for i, c in expected_clean)
    got = sorted((r.id_str, r.polarity, r.subjectivity) for r in scored)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        if e[1] is None:
            assert g[1] is None and g[2] is None
        else:
            assert abs(g[1] - e[1]) < 1e-12 and abs(g[2] - e[2]) < 1e-12, (g, e)
