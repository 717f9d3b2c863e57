"""Expected-result SQL (DuckDB dialect) for the documents-table classifiers.

The literal per-token formula over a view named ``documents``; it relies on
ids being unique, as the table promises.
"""

_HELD_OUT_SCORES = r"""
WITH corpus AS (
  SELECT doc_id, {label} AS label, regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text
  FROM {source}),
train AS (SELECT * FROM corpus WHERE doc_id % {modulus} <> 0),
classes AS (
  SELECT label, count(*) AS n_docs, count(*)::DOUBLE / (SELECT count(*) FROM train) AS prior
  FROM train GROUP BY label),
words AS (
  SELECT label, word, count(*) AS doc_freq
  FROM (SELECT label, unnest(list_distinct(regexp_extract_all(text, '[^ \t\n\r\f]+'))) AS word FROM train)
  GROUP BY label, word),
test AS (SELECT doc_id, label, text FROM corpus WHERE doc_id % {modulus} = 0),
tokens AS (
  SELECT doc_id, unnest(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM test),
scores AS (
  SELECT d.doc_id, c.label,
         ln(c.prior) + coalesce(sum(CASE WHEN t.doc_id IS NOT NULL
             THEN ln((coalesce(w.doc_freq, 0) + 1)::DOUBLE / (c.n_docs + 2)) END), 0) AS score
  FROM test d CROSS JOIN classes c
  LEFT JOIN tokens t ON t.doc_id = d.doc_id
  LEFT JOIN words w ON w.label = c.label AND w.word = t.word
  GROUP BY d.doc_id, c.label, c.prior),
best AS (
  SELECT doc_id, label AS predicted, score FROM scores
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label DESC, score DESC) = 1)
"""


def held_out_scores(label: str, modulus: int, source: str = "documents") -> str:
    """The scoring CTEs for a corpus labelled by ``label``, holding out ``doc_id % modulus = 0``."""
    return _HELD_OUT_SCORES.format(label=label, modulus=modulus, source=source)


_LANG_SCORES = held_out_scores("lang", 5)

_LABELLED = "(SELECT d.doc_id, d.text, l.quality, l.toxic FROM documents d JOIN labels l USING (doc_id))"

CLASSIFY_DOCUMENTS_BY_LANG_SQL = _LANG_SCORES + "SELECT doc_id, predicted, score FROM best"

EVALUATE_DOCUMENTS_BY_LANG_SQL = _LANG_SCORES + """
SELECT count_if(b.predicted = t.label)::BIGINT AS n_correct, count(*)::BIGINT AS n_total,
       CASE WHEN count(*) > 0 THEN count_if(b.predicted = t.label)::DOUBLE / count(*) END AS accuracy
FROM best b JOIN test t USING (doc_id)"""

CONFUSION_DOCUMENTS_BY_LANG_SQL = _LANG_SCORES + """
SELECT t.label AS lang, b.predicted, count(*)::BIGINT AS n_docs
FROM best b JOIN test t USING (doc_id) GROUP BY t.label, b.predicted"""

CLASSIFY_DOCUMENTS_BY_SOURCE_SQL = held_out_scores("source", 7) + "SELECT doc_id, predicted, score FROM best"

CLASSIFY_DOCUMENTS_QUALITY_SQL = held_out_scores("quality::VARCHAR", 5, _LABELLED) + (
    "SELECT b.doc_id, t.label, b.predicted, b.score FROM best b JOIN test t USING (doc_id)"
)

CLASSIFY_DOCUMENTS_TOXIC_SQL = held_out_scores("toxic::VARCHAR", 5, _LABELLED) + (
    "SELECT b.doc_id, t.label, b.predicted, b.score FROM best b JOIN test t USING (doc_id)"
)
