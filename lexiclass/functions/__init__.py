"""Column expressions: line parsing, quarantine reasons and the tokenizers."""

from lexiclass.functions.text import (
    REASON_COMMA_BEFORE_COLON,
    REASON_NO_COMMA,
    REASON_NO_ID,
    REASON_OK,
    clean_table_text,
    line_doc_id,
    line_label,
    line_text,
    malformed_reason,
    scoring_tokens,
    training_words,
)

__all__ = [
    "REASON_COMMA_BEFORE_COLON",
    "REASON_NO_COMMA",
    "REASON_NO_ID",
    "REASON_OK",
    "clean_table_text",
    "line_doc_id",
    "line_label",
    "line_text",
    "malformed_reason",
    "scoring_tokens",
    "training_words",
]
