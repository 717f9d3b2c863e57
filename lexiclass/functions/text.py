"""Column expressions for the line format and the two tokenizers.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside the JVM and whole-stage code generation.

Line layout: ``docId:label,word word ...``.  The id is the part before the
first colon, the label lies between the first colon (or the line start) and
the first comma, and the text is everything after the first comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate training words: space, tab, LF, CR and form feed.
# Vertical tab and no-break space are word characters.
TRAINING_SEPARATORS = r"[ \t\n\r\f]+"

# Quarantine reasons, in the order in which they are tested.
REASON_NO_COMMA = "no_comma"
REASON_COMMA_BEFORE_COLON = "comma_before_colon"
REASON_NO_ID = "no_id"
REASON_OK = "ok"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def colon_pos(value: str | Column) -> Column:
    """1-based position of the first ':' or 0."""
    return F.instr(_col(value), ":")


def comma_pos(value: str | Column) -> Column:
    """1-based position of the first ',' or 0."""
    return F.instr(_col(value), ",")


def line_doc_id(value: str | Column) -> Column:
    """The part before the first colon; NULL when the line has no colon."""
    v = _col(value)
    i = colon_pos(v)
    return F.when(i > 0, F.substring_index(v, ":", 1))


def line_label(value: str | Column) -> Column:
    """The part between the first colon (or the line start) and the first comma."""
    v = _col(value)
    i = colon_pos(v)
    k = comma_pos(v)
    return v.substr(i + 1, k - i - 1)


def line_text(value: str | Column) -> Column:
    """Everything after the first comma."""
    v = _col(value)
    return v.substr(comma_pos(v) + 1, F.length(v))


def malformed_reason(value: str | Column, require_id: bool) -> Column:
    """Why a line cannot be used, or NULL when it parses.

    ``no_comma`` when there is no comma (blank lines included), else
    ``comma_before_colon`` when a colon exists after the first comma, else,
    for lines that must carry an id, ``no_id`` when there is no colon.
    """
    v = _col(value)
    i = colon_pos(v)
    k = comma_pos(v)
    reason = F.when(k == 0, F.lit(REASON_NO_COMMA)).when(
        (i > 0) & (k < i), F.lit(REASON_COMMA_BEFORE_COLON)
    )
    if require_id:
        reason = reason.when(i == 0, F.lit(REASON_NO_ID))
    return reason


def clean_table_text(text: str | Column) -> Column:
    """Text of a table row as a line would hold it: NULL as '' and CR, LF as spaces."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.replace(F.replace(t, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def training_words(text: str | Column) -> Column:
    """Distinct training words of a text, as ``array<string>``.

    Words are maximal runs of characters other than space, tab, LF, CR and
    form feed.  Case, punctuation and Unicode form are kept.
    """
    parts = F.split(_col(text), TRAINING_SEPARATORS)
    return F.array_distinct(F.array_remove(parts, ""))


def scoring_tokens(text: str | Column) -> Column:
    """Scoring tokens of a text, as ``array<string>`` with repeats and order kept.

    The text is split at every single space.  Leading and doubled spaces give
    empty tokens, trailing empty tokens are dropped, empty text is one empty
    token and text of spaces only gives no token.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((trimmed == "") & (t != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def term_counts(text: str | Column) -> Column:
    """Distinct scoring tokens with their counts, as ``array<struct<word, tf>>``.

    Equal tokens are neighbours once sorted; each run of them gives one entry.
    """
    def runs(tokens: Column) -> Column:
        starts = F.array_compact(F.transform(
            tokens, lambda token, i: F.when((i == 0) | (token != F.get(tokens, i - 1)), i)))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda start, k: F.struct(
            F.get(tokens, start).alias("word"),
            (F.coalesce(F.get(s, k + 1), F.size(tokens)) - start).alias("tf"))))[0]

    # Wrapping a value in an array names it, so that it is computed once a text.
    return F.transform(F.array(F.array_sort(scoring_tokens(text))), runs)[0]
