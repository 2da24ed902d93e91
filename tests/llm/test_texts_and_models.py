"""Operators that look at one text at a time: exact round trips and held-out accuracy."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest

from chirpflow.llm import (grades, languages, licences, packing, pieces, rules, token_files)
from chirpflow.llm.tokens import word_encoder

WORD = re.compile("[^\x20\x09-\x0d]+")
#: Pieces of made-up texts that are hard on tokenizers.
HARD = [*"aeotnrsAIEé.,'!?;: 12\n\t\x0b", "the", "ing", "  ", "don't", "'S", "́", "ﬁ",
        "日本", "▁", "İ", "Σς", "\U0001f600"]


def hard_texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(HARD, k=draw.randrange(14))) for _ in range(n)]


def test_word_encoder_equals_the_tokenizer(tokenizers_dir):
    from tokenizers import Tokenizer

    path = tokenizers_dir("word_bpe_49k.json")
    plain, texts = Tokenizer.from_file(path), hard_texts(3000)
    for text, ids in zip(texts, word_encoder(path)(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_word_encoder_keeps_texts_apart(tokenizers_dir):
    from tokenizers import Tokenizer

    path = tokenizers_dir("word_bpe_49k.json")
    # Made up for the test: only the lower-case form is a special token.
    texts = [None, "Stop! stop.", "", " <|ENDOFTEXT|>. <|endoftext|>", "12. a.b; Éa, é,\n", "\t"]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encode = word_encoder(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == expected
    assert encode([]) == [] and encode([None, " "]) == [b"", b""]


def test_transducer_equals_sentencepiece(tokenizers_dir):
    import sentencepiece

    path = tokenizers_dir("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    ours = pieces.transducer(path)
    for text in hard_texts(3000, 2):
        ids = library.encode(text)
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ids) == library.decode(ids)


def test_words_are_remembered_once(tokenizers_dir):
    ours = pieces.Transducer(tokenizers_dir("piece_bpe_32k.model"))
    assert ours.encode("some words").tolist() == ours.encode("some words ").tolist()[:-1]
    assert {"some", "words"} <= ours.words.keys()
    assert not {f"{pieces.SPACE}{w}" for w in ours.words} & ours.segments.keys()


def test_pieces_decode_to_the_text(odd_docs, no_docs, tokenizers_dir):
    model = tokenizers_dir("piece_bpe_32k.model")
    back = pieces.decode_pieces(pieces.encode_pieces(odd_docs, model), model)
    assert all(r["decoded_text"] == (r["text"] or "") for r in back.collect())
    assert pieces.encode_pieces(no_docs, model).count() == 0


def test_token_files_hold_all_ids_in_order(odd_docs, no_docs, tokenizers_dir, tmp_path):
    path = tokenizers_dir("word_bpe_49k.json")
    files = token_files.write_token_files(odd_docs, f"{tmp_path}/a", path, 1)
    got = token_files.read_token_files(odd_docs.sparkSession, files,
                                       odd_docs.schema["doc_id"].dataType).collect()
    got.sort(key=lambda r: r["start"])
    rows = odd_docs.select("doc_id", "text").collect()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    encoded = word_encoder(path)([r["text"] for r in rows])
    end = np.array([1], "<u4").tobytes()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == Counter(
        (r["doc_id"], ids + end) for r, ids in zip(rows, encoded, strict=True))
    assert [r["start"] for r in got] == np.cumsum([0, *(len(r["ids"]) // 4 for r in got)])[:-1].tolist()
    one = token_files.TokenFile(files.first()["path"])
    assert one.ids(len(one.sizes) - 1)[-1] == 1
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(files.first()["path"], b"other")
    empty = token_files.write_token_files(no_docs, f"{tmp_path}/b", path, 1)
    assert empty.count() == 0


@pytest.mark.parametrize("end_id", [65_535, 65_536, 70_000])
def test_token_files_hold_large_ids(odd_docs, tokenizers_dir, tmp_path, end_id):
    files = token_files.write_token_files(odd_docs, f"{tmp_path}/a", tokenizers_dir(
        "word_bpe_49k.json"), end_id)
    got = token_files.read_token_files(odd_docs.sparkSession, files,
                                       odd_docs.schema["doc_id"].dataType).collect()
    assert {int(np.frombuffer(r["ids"], "<u4")[-1]) for r in got} == {end_id}


def test_dictionary_learns_from_the_whole_table(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('s', id div 5000) as text")
    drawn = Counter(r["text"] for r in token_files.sample_texts(docs).collect())
    assert set(drawn) == {"s0", "s1", "s2", "s3"} and min(drawn.values()) > 300
    assert 1500 < sum(drawn.values()) < 2500
    assert token_files.sample_texts(docs.limit(50)).count() == 50


def packed_exactly(pieces_, wanted, window):
    """Every id lies in one piece, and sequences are gapless and need no padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, ids, sequence, offset in pieces_:
        by_doc[doc].append((start, ids))
        by_sequence[sequence].append((offset, len(ids)))
    for doc, ids in wanted.items():
        parts = sorted(by_doc.pop(doc), key=lambda p: p[0])
        assert np.concatenate([p for _, p in parts]).tolist() == list(ids)
    assert not by_doc
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length
            at += length
        assert at == window or at < window and at & (at - 1) == 0


@pytest.mark.parametrize("window, grain", [(4096, 64), (16, 4), (8, 1)])
def test_packer_keeps_every_id(window, grain):
    draw = random.Random(window)
    wanted = {d: range(draw.randrange(1, 3 * window)) for d in range(300)}
    packer = packing.Packer(window, grain)
    made = [p for d, ids in wanted.items() for p in packer.add(d, np.array(ids))]
    packed_exactly([*made, *packer.finish()], wanted, window)


def test_packing_odd_rows(odd_docs, no_docs, tokenizers_dir):
    path = tokenizers_dir("word_bpe_49k.json")
    got = packing.pack_documents(odd_docs, path, 2).collect()
    ids = sum(len(x) // 4 + 1 for x in word_encoder(path)([r["text"] for r in odd_docs.collect()]))
    assert sum(r["length"] for r in got) == ids
    assert packing.pack_documents(no_docs, path, 2).count() == 0


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    twice = sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i])
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice,
            len(marked))


def test_rule_counts_equal_plain_python():
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", "é", " ", " ", "\n", "#", "|"], k=40))
             for _ in range(500)]
    for text in [*texts, None, "", "\n\n", "a a a a a"]:
        assert rules.count_text(text)[:5] == plain_counts(text)


def test_quality_verdicts(spark, odd_docs, no_docs):
    # Made-up prose, the same with symbols after each word, and shouted repeats.
    draw = random.Random(6)
    common = "the of and to in is that it was for on with as by at from this be are an".split()
    good = [" ".join(draw.choice(common) if draw.random() < 0.4 else f"wor{draw.randrange(9999)}d"
                     for _ in range(80)) for _ in range(120)]
    symbols = [re.sub(r"(\w+)", r"\1###", t) for t in good[:12]]
    shouted = ["\n".join([t.upper() + "!!"] * 2) for t in good[12:20]]
    rows = list(enumerate([*good, *symbols, *shouted]))
    got = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(len(good)))
    odd = rules.judge_quality(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r["kept"] for r in odd)
    assert rules.judge_quality(no_docs).count() == 0


def test_languages_and_mixtures(spark, odd_docs, no_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = languages.fit_languages(docs.where("doc_id % 2 = 0"))
    found = languages.identify_languages(docs.where("doc_id % 2 = 1"), model)
    right = found.selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.95
    one = {r["lang"]: r["text"] for r in docs.where("n_chars > 2000").collect()}
    both = model.mixture(one["en"][:2000] + " " + one["de"][:2000])
    assert set(both) == {"en", "de"} and abs(both["en"] - 0.5) < 0.1
    got = languages.identify_languages(odd_docs, model).collect()
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] in (3, 4, 5)} == {("und", 0.0)}
    nothing = languages.fit_languages(no_docs)
    assert languages.identify_languages(odd_docs, nothing).where("lang_pred != 'und'").count() == 0


def test_grades_hold_on_unseen_texts(spark, odd_docs, no_docs):
    # Made-up words: "vile" and its kin mark grade 0, "%%%" grade 1.
    draw = random.Random(8)

    def text(grade):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 90))]
        if grade < 2:
            for _ in range(draw.randrange(1, 4)):
                mark = draw.choice(["vile", "awful", "nasty"]) if grade == 0 else "%%%"
                words.insert(draw.randrange(len(words)), mark)
        return " ".join(words)

    rows = [(i, text(g), g) for i, g in enumerate(draw.choices([0, 1, 2], [1, 1, 6], k=1200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grades.fit_grades(docs, docs.where("doc_id < 800"))
    assert (np.diff(model.thresholds) >= 0).all()
    unseen = grades.grade_documents(docs.where("doc_id >= 800"), model, 2)
    right = unseen.selectExpr("avg(cast((tail_probability >= 0.5) = (grade = 2) as int))").first()[0]
    assert right > 0.95
    graded = grades.grade_documents(odd_docs, model, 2).collect()
    assert len(graded) == odd_docs.count()
    # Texts without tokens, or with unknown ones only, are not taken for perfect ones.
    assert max(r.tail_probability for r in graded if not (r.text or "").strip() or "word" in r.text) == 0
    blank = grades.fit_grades(no_docs, docs.where("false"))
    assert grades.grade_documents(odd_docs, blank, 1).count() == odd_docs.count()


def test_licences_are_named_and_others_are_not(spark, odd_docs, no_docs):
    model = licences.train_licences()
    for family, notices in licences.NOTICES.items():
        for notice in notices:
            found = model.paragraph(licences.words_in(f"This text, by A. Nobody, is {notice}."))
            assert found and found[0] == family
    for other in [*licences.OTHERS, "", "His fishing license was released under the new law."]:
        assert model.paragraph(licences.words_in(other)) is None
    docs = spark.createDataFrame([(1, "First.\nReleased under the MIT License.\nLast.")],
                                 "doc_id long, text string")
    [hit] = licences.scan_licences(docs, model).first()["licences"]
    assert (hit["paragraph"], hit["family"]) == (1, "MIT")
    assert licences.scan_licences(odd_docs, model).where("size(licences) > 0").count() == 0
    assert licences.scan_licences(no_docs, model).count() == 0


#: How public licences are usually granted at the head of a file.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use and copy it.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met:",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU General Public License as published by the Free Software Foundation, either "
           "version 3 of the License, or (at your option) any later version.",
}


@pytest.mark.parametrize("sign", ["", " * ", "C "])
@pytest.mark.parametrize("width", [40, 60, 78])
def test_wrapped_notices_are_found(width, sign):
    model = licences.train_licences()
    for family, grant in GRANTS.items():
        lines = ["Some program", "", *textwrap.wrap(grant, width), "", "The end."]
        found = model.grants("\n".join(sign + line for line in lines))
        assert [f[1] for f in found] == [family]
    every = "\n".join(textwrap.fill(grant, width, initial_indent=sign, subsequent_indent=sign)
                      for grant in GRANTS.values())
    assert {f[1] for f in model.grants(every)} == set(GRANTS)
    for other in licences.OTHERS:
        assert not model.grants(textwrap.fill(other, 20))


def test_wrapped_notices_of_a_table(spark):
    docs = spark.createDataFrame([(1, textwrap.fill(GRANTS["MIT"], 70))], "doc_id long, text string")
    [hit] = licences.scan_licences(docs).first()["licences"]
    assert (hit["paragraph"], hit["family"]) == (0, "MIT")


def test_other_languages_show_their_function_words():
    # Made up for the test: clean texts in languages without a list of function words.
    russian = ("Вчера мы вернулись домой поздно, и на кухне ещё горел свет. Бабушка ждала нас с чаем и "
               "пирогом, а дедушка сидел у окна и читал газету. Мы сели за стол и долго говорили о том, как "
               "прошла неделя.")
    turkish = ("Dün eve geç döndük ve mutfakta ışık yanıyordu. Annem bizi çay ve börekle bekliyordu, babam da "
               "bir köşede gazete okuyordu. Bir süre sustuk ve yağmuru dinledik, sonra da eski bir şarkı açtık.")
    for text in (russian, turkish):
        n_words, *_, n_function_words, _ = rules.count_text(text)
        assert n_function_words > 0.1 * n_words
    junk = " ".join(f"x{i}&&" for i in range(60)) + " ab ?? ?? 12 12"
    assert rules.count_text(junk)[-2] == 0
