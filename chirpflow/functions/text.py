"""Text cleaning and token extraction as JVM-side column expressions.

Patterns are Java regular expressions passed through the Column API, so no
SQL string literal ever consumes a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any code point above U+007F.
NON_ASCII = "[^\\x00-\\x7F]"
# Python's str.split() white space over ASCII: tab, LF, VT, FF, CR, \x1c-\x1f, space.
WHITESPACE_CLASS = "[\\x09-\\x0D\\x1C-\\x20]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# A link starts where a word does or where the last match ended; trying every letter
# of a long word would take quadratic time.
LINK = "(?:(?<!\\w)|\\G)\\w+://[^\\x09-\\x0D\\x1C-\\x20]+"
# Neither an ASCII letter or digit nor a space or tab.  It is tried at every character, and
# Java looks \p{Alnum} up in a table but tests each range of [0-9A-Za-z] in turn.
SYMBOL = "[^\\p{Alnum} \\t]"
# Mentions, a non-alphanumeric character followed by exactly 33 spaces, and URLs,
# tried in this order at each position (one left-to-right pass).
NOISE = "@[A-Za-z0-9]+|" + SYMBOL + " {33}|" + LINK
# The same with every punctuation or symbol character removed as well.
NOISE_PUNCT = "@[A-Za-z0-9]+|" + SYMBOL + "|" + LINK
# Tokens the sentiment scorer and the word reports look at (lower-cased text).
SCORE_TOKEN = "[a-z]+(?:'[a-z]+)?"
# Words for the tokenizer: runs of Unicode letters, digits, underscores and apostrophes.
WORD = "[\\p{L}\\p{N}_']+"
# A character that can sit inside a word; keyword, hashtag and mention borders exclude it.
WORD_CHAR = "[\\p{L}\\p{N}_]"
NOT_WORD_CHAR = "[^\\p{L}\\p{N}_]"
HASHTAG = "(?:^|" + NOT_WORD_CHAR + ")#(" + WORD_CHAR + "+)"
MENTION = "(?:^|" + NOT_WORD_CHAR + ")@([A-Za-z0-9_]+)"
RETWEET_PREFIX = "^RT @([A-Za-z0-9_]+):"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every non-ASCII character.  Null or '' gives null; emoji-only gives ''."""
    c = _col(c)
    return F.regexp_replace(F.nullif(c, F.lit("")), F.lit(NON_ASCII), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    """Split on white space and re-join with single spaces (no outer space)."""
    return F.trim(F.regexp_replace(_col(c), F.lit(WHITESPACE_RUN), F.lit(" ")))


def clean_text(c: Column | str, strip_punctuation: bool = False) -> Column:
    """Replace mentions and links (and optionally punctuation) by a space, then
    collapse white space.  Expects ASCII-stripped text; null stays null."""
    pattern = NOISE_PUNCT if strip_punctuation else NOISE
    return collapse_whitespace(F.regexp_replace(_col(c), F.lit(pattern), F.lit(" ")))


def cleaned_status_text(c: Column | str = "text", strip_punctuation: bool = False) -> Column:
    """Raw status text to cleaned text: ASCII strip, then clean."""
    return clean_text(strip_non_ascii(c), strip_punctuation)


def with_cleaned_text(df: DataFrame, name: str = "cleaned_tweet", text: str = "text") -> DataFrame:
    """``df`` with the cleaned text of its raw ``text``.

    It comes from a generator because a filter on it would otherwise move below the cleaning and
    repeat it for each reference.
    """
    return df.select("*", F.explode(F.array(cleaned_status_text(text))).alias(name))


def score_tokens(cleaned: Column | str) -> Column:
    """Lower-cased [a-z]+('[a-z]+)? tokens of cleaned text, in order."""
    return F.regexp_extract_all(F.lower(_col(cleaned)), F.lit(SCORE_TOKEN), 0)


def words(c: Column | str) -> Column:
    """Unicode word runs (letters, digits, underscores, apostrophes), case kept."""
    return F.regexp_extract_all(_col(c), F.lit(WORD), 0)


def hashtags(c: Column | str) -> Column:
    """Distinct case-folded hashtags of raw text, once per text."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(_col(c), F.lit(HASHTAG), 1), lambda t: F.lower(t)))


def mentions(c: Column | str) -> Column:
    """Distinct case-folded mentioned accounts of raw text (e-mails excluded)."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(_col(c), F.lit(MENTION), 1), lambda t: F.lower(t)))


def retweet_source(c: Column | str) -> Column:
    """Case-folded name in a leading 'RT @name:' prefix, else null."""
    name = F.regexp_extract(_col(c), RETWEET_PREFIX, 1)
    return F.when(name != "", F.lower(name))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's length counts code points)."""
    return F.length(_col(c))
