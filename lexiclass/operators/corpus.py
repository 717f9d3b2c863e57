"""From raw lines or table rows to a corpus ``(doc_id, label, text)``.

Raw lines are cut at the first ':' and the first ','; nothing is trimmed and
any field may be empty.  Lines that cannot be cut go to a quarantine with a
reason instead of stopping a job, except in :func:`parse_records`, which
keeps the strict behaviour of failing on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.functions.text import (
    REASON_OK,
    clean_table_text,
    line_doc_id,
    line_label,
    line_text,
    malformed_reason,
)

CORPUS_COLUMNS = ["doc_id", "label", "text"]


def _fields(value: str = "value") -> list:
    return [
        line_doc_id(value).alias("doc_id"),
        line_label(value).alias("label"),
        line_text(value).alias("text"),
    ]


def parse_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Cut every line into ``(doc_id, label, text)``; fail on a malformed line.

    A line is malformed if it has no comma or its first comma comes before
    its first colon.  The check sits in a filter, so it cannot be pruned away
    and any action over the result raises on the first bad line.
    """
    reason = malformed_reason(value_col, require_id=False)
    guard = F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed line ("), reason, F.lit("): "), F.col(value_col)))
    )
    return lines.where(guard).select(*_fields(value_col))


def with_reason(lines: DataFrame, require_id: bool, value_col: str = "value") -> DataFrame:
    """Lines with a ``reason`` column: the quarantine reason or ``'ok'``."""
    reason = F.coalesce(malformed_reason(value_col, require_id), F.lit(REASON_OK))
    return lines.select(F.col(value_col).alias("line"), reason.alias("reason"))


def well_formed(lines: DataFrame, require_id: bool = False, value_col: str = "value") -> DataFrame:
    """Parsed records of the usable lines; malformed ones are set aside.

    With ``require_id`` a line without a colon (so without a doc_id) is set
    aside too, as lines to classify must carry an id.
    """
    reason = malformed_reason(value_col, require_id)
    return lines.where(reason.isNull()).select(*_fields(value_col))


def quarantined(lines: DataFrame, origin: str, require_id: bool, value_col: str = "value") -> DataFrame:
    """Rows ``(origin, line, reason)`` of the lines that cannot be used."""
    reason = malformed_reason(value_col, require_id)
    return lines.where(reason.isNotNull()).select(
        F.lit(origin).alias("origin"), F.col(value_col).alias("line"), reason.alias("reason")
    )


def split_lines(lines: DataFrame, origin: str, require_id: bool,
                value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: every line lands in exactly one of the two."""
    return (well_formed(lines, require_id, value_col),
            quarantined(lines, origin, require_id, value_col))


def doc_labels(records: DataFrame) -> DataFrame:
    """``(doc_id, label)`` per record with an id; copies repeat."""
    return records.where(F.col("doc_id").isNotNull()).select("doc_id", "label")


def true_labels(records: DataFrame) -> DataFrame:
    """``(doc_id, label)`` once per id: the greatest of its labels."""
    return doc_labels(records).groupBy("doc_id").agg(F.max("label").alias("label"))


def scoring_records(records: DataFrame) -> DataFrame:
    """Records that can be classified: those with an id."""
    return records.where(F.col("doc_id").isNotNull())


def corpus_from_table(table: DataFrame, id_col: str, label_col: str, text_col: str,
                      label_as_string: bool = True) -> DataFrame:
    """A corpus from table columns.

    The id keeps its own type.  A NULL text counts as '' and every CR and LF
    becomes a space, as a line file could not hold them.  The label is cast
    to string (a 0/1 column becomes '0'/'1').
    """
    label = F.col(label_col)
    if label_as_string:
        label = label.cast("string")
    return table.select(
        F.col(id_col).alias("doc_id"),
        label.alias("label"),
        clean_table_text(text_col).alias("text"),
    )


def require_labels(corpus: DataFrame) -> DataFrame:
    """The corpus, failing on any row with a NULL label once it is used."""
    guard = F.when(F.col("label").isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("training row without a label: "), F.col("doc_id").cast("string")))
    )
    return corpus.where(guard)
