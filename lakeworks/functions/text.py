"""Text expressions: normalising, matching, title parsing, token lists and lexicon polarity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(col: str | Column) -> Column:
    """Lower-case a text column so that values differing only in case compare equal."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def strip_chars(col: str | Column, chars: str) -> Column:
    """Delete every occurrence of the given characters (for example '-' in identifiers)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, chars, "")


def reformat(col: str | Column, pattern: str, replacement: str) -> Column:
    """Rewrite text by regex groups, for example ``(\\d{3})(\\d{2})(\\d{4})`` to ``$1-$2-$3``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, pattern, replacement)


def _last_index(col: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``col``; 0 when absent."""
    from_end = F.locate(ch, F.reverse(col))
    return F.when(from_end > 0, F.length(col) - from_end + 1).otherwise(F.lit(0))


def bracket_year(col: str | Column) -> Column:
    """Whole integer between the last '(' and the last ')' of a title, surrounding spaces removed.

    Null when either bracket is missing, when ')' comes before '(', or when the text between them
    is not a whole integer (a range such as 1965-1966, for example).
    """
    c = F.col(col) if isinstance(col, str) else col
    open_at = _last_index(c, "(")
    close_at = _last_index(c, ")")
    inner = F.trim(
        F.when(
            (open_at > 0) & (close_at > open_at),
            c.substr(open_at + 1, close_at - open_at - 1),
        )
    )
    return F.when(inner.rlike(r"^[+-]?[0-9]+$"), inner.try_cast("int"))


def split_list(col: str | Column, sep: str = "|") -> Column:
    """Split delimited text into an array, keeping empty pieces and stored order."""
    c = F.col(col) if isinstance(col, str) else col
    import re

    return F.split(c, re.escape(sep), -1)


def explode_tokens(df, col: str, sep: str, alias: str):
    """One row per delimited token of ``col``; a row whose list is null is dropped."""
    return df.withColumn(alias, F.explode(split_list(col, sep)))


def letter_tokens(col: str | Column) -> Column:
    """Maximal runs of ASCII letters, lower-cased, as an array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(c, F.lit("([A-Za-z]+)"), 1), lambda t: F.lower(t))


# Default polarity lexicon: +1 words, then -1 words.
POSITIVE_WORDS = ("good", "great", "love", "best", "happy", "excellent", "nice", "wonderful", "fast", "win")
NEGATIVE_WORDS = ("bad", "awful", "hate", "worst", "sad", "terrible", "slow", "broken", "stupid", "lose")


def default_lexicon() -> dict[str, float]:
    """Word scores used when no lexicon is given."""
    lex = {w: 1.0 for w in POSITIVE_WORDS}
    lex.update({w: -1.0 for w in NEGATIVE_WORDS})
    return lex


def polarity(col: str | Column, lexicon: Mapping[str, float] | None = None) -> Column:
    """Mean lexicon score over the tokens of a text that appear in the lexicon; 0.0 when none do.

    Stateless and native: tokens come from a regex, scores from a literal map, and the mean from
    array higher-order functions, so it runs in streams without a Python worker.
    """
    lex = default_lexicon() if lexicon is None else dict(lexicon)
    if not lex:
        return F.lit(0.0)
    pairs = []
    for word, score in sorted(lex.items()):
        pairs += [F.lit(word), F.lit(float(score))]
    scores_map = F.create_map(*pairs)
    scores = F.filter(
        F.transform(letter_tokens(col), lambda t: scores_map[t]), lambda s: s.isNotNull()
    )
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    return F.when(F.size(scores) > 0, total / F.size(scores)).otherwise(F.lit(0.0))
