"""Quality rules that vote, weighed by weak supervision.

Each rule looks at a few counts of a text and votes that the text is good or that
it is bad, or abstains.  How far each rule can be trusted is estimated from
the votes alone, by expectation-maximisation over a two-class model in which
rules err independently given the class (Dawid and Skene, 1979; Ratner et al.,
2017).  A text is kept if its posterior probability of being good is at least a
half.  The model only needs how often each combination of votes occurs, a table
whose size depends on the number of rules and not on the corpus.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import add_columns

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_stop_words long, n_marks long")

NEW_COLUMNS = ("quality_probability", "base_failed", "kept")

#: Frequent function words of English, German, French and Spanish.  Texts in other languages
#: show theirs by repeating them: short words without marks.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it of on that the this to was were will with
    das dem den der des die ein eine ist mit nicht sich sie und von zu
    au avec ce dans des du elle en est et la le les par pas pour que qui sur un une
    con de del el es esta las lo los no para por se su una y""".encode().split())

SHORT_WORD = 4

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: ASCII punctuation but for the dots, commas and quotes of ordinary text.
MARKS = b"!#$%&()*+-/:;<=>?@[\\]^_`{|}~"

#: Times as often, at least, that a rule speaks on the texts it is meant for.
EDGE = 4

#: Each rule gives its one vote where its condition holds and abstains elsewhere.
RULES = {
    "many_symbols": ("bad", "n_symbols > 0.1 * n_words"),
    "repeated_lines": ("bad", "n_dup_lines > 0.3 * n_lines"),
    "repeated_words": ("bad", "n_repeat_words > 0.3 * n_words"),
    "shouting": ("bad", "n_capitals > 0.4 * word_chars"),
    "much_punctuation": ("bad", "n_marks > 0.5 * n_words"),
    "odd_word_length": ("bad", "word_chars not between 2 * n_words and 14 * n_words"),
    "no_function_words": ("bad", "n_stop_words < 0.02 * n_words"),
    "function_words": ("good", "n_stop_words > 0.1 * n_words"),
}


def is_function_word(word: bytes, times: int) -> bool:
    """Whether a word that a text holds so many times is one, as far as its form tells."""
    if word in STOP_WORDS:
        return True
    if times == 1 or len(word) > 4 * SHORT_WORD:
        return False
    letters = word.decode("utf-8", "replace")
    return len(letters) <= SHORT_WORD and letters.isalpha()


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; a null text counts as an empty one.

    A repeated line has a word and equals an earlier line.  A repeated word
    lies in a window of three words that the text holds twice or more.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    repeated = end = 0
    if len(set(zip(words, words[1:], words[2:], strict=False))) < len(words) - 2:
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text or "") - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(data) - len(data.translate(None, CAPITALS)),
            sum(n for w, n in Counter(words).items() if is_function_word(w, n)), len(data) - len(data.translate(None, MARKS)))


def count_words_and_lines(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with the counts that the rules look at, one row per row."""
    return add_columns(docs, text, COUNTS, lambda: lambda texts: map(count_text, texts), keep)


def votes_of_rules() -> Column:
    """One number per row that holds all votes: a bit for each rule that speaks."""
    bits = [F.when(F.expr(test), 2**k).otherwise(0) for k, (_, test) in enumerate(RULES.values())]
    return reduce(Column.__add__, bits).cast("int")


def fit_votes(spoke: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Posterior probability of "good" for each combination of votes.

    ``spoke`` has a row for each combination and a column for each rule.  What
    is estimated is how often each rule speaks on good and on bad texts.  A
    rule is taken to speak at least ``EDGE`` times as often on the texts that
    it is meant for; this also fixes which class is the good one.
    """
    good_rule = np.array([vote == "good" for vote, _ in RULES.values()])
    rates = np.where(good_rule, [[0.8], [0.2]], [[0.01], [0.3]])
    prior, good = np.array([0.8, 0.2]), np.full(len(counts), 0.5)
    for _ in range(rounds):
        joint = np.log(prior) + spoke @ np.log(rates).T + (1 - spoke) @ np.log(1 - rates).T
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        before, good = good, joint[:, 0] / joint.sum(axis=1)
        if np.abs(good - before).max() < 1e-9:
            break
        share = np.stack([good, 1 - good]) * counts
        total = share.sum(axis=1, keepdims=True)
        # One imagined text of each kind keeps every rate inside (0, 1).
        rates = (share @ spoke + 1) / (total + 2)
        rates[0] = np.where(good_rule, rates[0], np.minimum(rates[0], rates[1] / EDGE))
        rates[1] = np.where(good_rule, np.minimum(rates[1], rates[0] / EDGE), rates[1])
        prior = (total[:, 0] + 1) / (counts.sum() + 2)
    return good


def judge_quality(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with the counts, ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base check with fewer than 50 words or with more than half
    of its words in repeated windows, and is then not kept whatever the votes;
    so are null and empty texts.  Repeated rows are judged alike.  All rows are
    returned.  Texts are counted twice, once to learn the weights, instead of
    writing them anywhere.  Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in NEW_COLUMNS])
    counted = count_words_and_lines(docs, text, keep).withColumn("_rule_votes", votes_of_rules())
    # At most 2 ** len(RULES) rows, whatever the corpus.
    seen = (count_words_and_lines(docs.select(text), text, [])
            .groupBy(votes_of_rules().alias("votes")).count().orderBy("votes").collect())
    if seen:
        votes = np.array([r["votes"] for r in seen])
        spoke = votes[:, None] >> np.arange(len(RULES)) & 1
        good = fit_votes(spoke, np.array([r["count"] for r in seen], dtype=float))
    else:
        votes, good = np.array([0]), np.array([0.5])
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(int(v), float(g)) for v, g in zip(votes, good, strict=True)],
        "_rule_votes int, quality_probability double")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (counted.join(F.broadcast(table), "_rule_votes", "left").drop("_rule_votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= 0.5)))
