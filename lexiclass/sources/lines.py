"""Text-line files: the classifier's native input format.

One document per line, ``docId:label,word word ...``, no header.  A folder,
a file or a glob is read as one row per line; the line terminator is dropped
and everything else is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.text import clean_table_text


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Rows ``(value string)``, one per line of the text files under ``path``."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, value_col: str = "value") -> None:
    """Write one line per row into a new folder of text files.

    Values must not hold CR or LF, or a line would come back as several.
    """
    lines.select(F.col(value_col).alias("value")).write.mode("errorifexists").text(path)


def format_lines(corpus: DataFrame, id_col: str = "doc_id", label_col: str = "label",
                 text_col: str = "text") -> DataFrame:
    """Rows ``(value)`` in the line layout, with CR and LF of the text as spaces.

    A NULL text is written as empty; the id is written in its string form.
    """
    value = F.concat(
        F.col(id_col).cast("string"),
        F.lit(":"),
        F.col(label_col),
        F.lit(","),
        clean_table_text(text_col),
    )
    return corpus.select(value.alias("value"))
