"""Corpus-wide operators against plain Python that looks at all pairs or windows."""

import random
import re

import numpy as np
import xxhash

from chirpflow.llm import repeats, simhash, sketches

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_removal(rows, window):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone[k:k + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, x in zip(words, gone, strict=True) if not x)
        out.append((i, len(words), sum(gone), None if text is None else kept))
    return out


def key(row):
    return [(x is None, x or 0) for x in row[:3]] + [row[3] or ""]


def removed(docs, window):
    got = repeats.remove_repeats(docs, window)
    return got.select("doc_id", "n_words", "n_removed", "kept_text").collect()


def test_removal_equals_plain_python_on_few_letters(spark):
    # Words of one of two letters repeat in every possible way.
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices("ab", k=draw.randrange(30)))) for i in range(150)]
    for window in (4, 7):
        got = removed(spark.createDataFrame(rows, "doc_id long, text string"), window)
        assert sorted(map(tuple, got), key=key) == sorted(plain_removal(rows, window), key=key)


def test_removal_on_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, removed(odd_docs, 6)), key=key) == sorted(
        plain_removal(rows, 6), key=key)
    assert removed(no_docs, 6) == []


def plain_fingerprint(text, shingle=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    """Smallest id reachable from each row, by flooding over all pairs."""
    out = []
    for start in range(len(prints)):
        reached, todo = {start}, [start]
        while todo:
            i = todo.pop()
            new = [j for j in range(len(prints)) if j not in reached
                   and (prints[i][1] ^ prints[j][1]).bit_count() <= most]
            reached.update(new)
            todo += new
        out.append(min((prints[i][0] for i in reached if prints[i][0] is not None), default=None))
    return out


def test_fingerprints_and_groups_on_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in odd_docs.collect()]
    want = [(i, f, c) for (i, f), c in zip(rows, plain_groups(rows, 2), strict=True)]
    got = [(r["doc_id"], r["simhash"] % (1 << 64), r["component_id"])
           for r in simhash.group_near_duplicates(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.group_near_duplicates(no_docs).count() == 0
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(odd_docs).collect()]
    assert sorted(kept, key=str) == sorted(
        {i for i, _, c in want if i == c} | {None}, key=str)


def test_near_links_in_both_forms(spark, monkeypatch):
    # Chains of fingerprints one to three bits apart, among unrelated ones.
    draw = random.Random(5)
    prints = []
    for _ in range(12):
        x = draw.getrandbits(64)
        for _ in range(6):
            prints.append(x)
            for _ in range(draw.randrange(1, 4)):
                x ^= 1 << draw.randrange(64)
    prints = sorted(set(prints))
    rows = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    want = plain_groups(list(enumerate(prints)), 2)
    for at_once in (8192, 2):
        monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", at_once)
        links = simhash.near_links(spark.createDataFrame(rows, "simhash long"), 2).collect()
        place = {r[0]: k for k, r in enumerate(rows)}
        label = list(range(len(rows)))
        for _ in label:
            for a, b in links:
                low = min(label[place[a]], label[place[b]])
                label[place[a]] = label[place[b]] = low
        assert label == want


def test_sketches_on_odd_rows(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    got = {r["doc_id"]: r for r in sketches.compare_edits(docs).collect()}
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(rows):
        after = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_text"] == text[:len(text) - half] + after[:half]
        assert bool(got[i]["sketch"]) == bool(WORD.findall(text))
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[1]["sketch"] == got[2]["sketch"] and got[1]["near_next"] == 1.0
    assert sketches.compare_edits(no_docs).count() == 0


def test_sketch_measures_containment(spark):
    # Made-up words; the first text is a tenth of the second.
    words = [f"w{i}" for i in range(4000)]
    pair = [(1, " ".join(words[:400])), (2, " ".join(words))]
    got = sketches.compare_edits(spark.createDataFrame(pair, "doc_id long, text string"))
    near = {r["doc_id"]: r["near_next"] for r in got.collect()}
    assert near[1] == 1.0 and abs(near[2] - 0.1) < 0.04


def test_short_texts_lie_in_longer_ones(spark):
    # Made up for the test: texts of 2 to 8 words, each followed by one that holds it, or by none.
    draw = random.Random(4)
    words = [[f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(120)]
    rows = []
    for i, long in enumerate(words):
        part = long[20:20 + 2 + i % 7]
        rows += [(2 * i, "  ".join(part)), (2 * i + 1, " ".join(long if i % 3 else reversed(long)))]
    got = {r.doc_id: r for r in sketches.compare_edits(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[2 * i].near_next for i in range(120)] == [float(i % 3 > 0) for i in range(120)]
