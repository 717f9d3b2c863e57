"""Expected-result SQL (DuckDB dialect) for the queries of :mod:`lexiclass.plans.model_tuning`."""

from lexiclass.plans.lines_sql import CLASS_TRAIN, MODEL, SCORES, TEST_RECORDS, TOKENS, _with
from lexiclass.plans.table_corpus_sql import _FEEDBACK_DOCS

_ARRIVALS = r"""
arrivals AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text
  FROM doc_stream QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY received_at, sent_at DESC NULLS LAST, channel DESC, text DESC NULLS LAST) = 1)"""
_ARRIVED = _ARRIVALS + ", test AS (SELECT doc_id, '' AS label, text FROM arrivals)"

# Training lines and the documents with a human label, with classes for labels.
RETRAIN_ROWS = CLASS_TRAIN.replace(
    "FROM line_train WHERE", "FROM (SELECT * EXCLUDE (line) FROM line_train UNION ALL SELECT * FROM fb_docs) WHERE")

REFRESH_STORED_PREDICTIONS_SQL = (
    "WITH old AS (" + _with(CLASS_TRAIN, _ARRIVED, MODEL, TOKENS, SCORES) + "SELECT * FROM best), new AS ("
    + _with(_FEEDBACK_DOCS, RETRAIN_ROWS, _ARRIVED, MODEL, TOKENS, SCORES) + """SELECT * FROM best)
SELECT doc_id, old.predicted AS old_predicted, new.predicted, new.score
FROM new LEFT JOIN old USING (doc_id) WHERE old.predicted IS DISTINCT FROM new.predicted""")

# Test lines and messages are scored together, told apart by the first letter of their ids.
ROUTE_CONFIDENT_DOCS_SQL = _with(
    CLASS_TRAIN, TEST_RECORDS.replace("test AS (", "test_rows AS ("), _ARRIVALS, """
test AS (SELECT 't' || doc_id AS doc_id, label, text FROM test_rows
         UNION ALL SELECT 's' || doc_id, '', text FROM arrivals)""", MODEL, TOKENS, SCORES) + """,
class_best AS (SELECT doc_id, label, max(score) AS score FROM scores GROUP BY doc_id, label),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label DESC) AS rank FROM class_best),
margins AS (
  SELECT a.doc_id, a.label AS predicted, a.score - b.score AS margin
  FROM ranked a LEFT JOIN ranked b ON a.doc_id = b.doc_id AND b.rank = 2 WHERE a.rank = 1),
given AS (SELECT 't' || doc_id AS doc_id, max(lower(trim(label, ' '))) AS label FROM test_rows GROUP BY ALL),
known AS (SELECT predicted, round(margin, 6) AS margin, label = predicted AS hit
          FROM margins JOIN given USING (doc_id) WHERE label <> '' AND margin IS NOT NULL),
reliable AS (
  SELECT a.predicted, a.margin FROM (SELECT DISTINCT predicted, margin FROM known) a
  JOIN known b ON a.predicted = b.predicted AND b.margin >= a.margin
  GROUP BY ALL HAVING count_if(b.hit) / count(*) >= 0.95),
thresholds AS (SELECT predicted, min(margin) AS threshold FROM reliable GROUP BY predicted)
SELECT a.doc_id, m.predicted, m.margin, coalesce(round(m.margin, 6) >= t.threshold, false) AS accepted
FROM arrivals a LEFT JOIN margins m ON m.doc_id = 's' || a.doc_id LEFT JOIN thresholds t USING (predicted)"""

SHRINK_MODEL_SQL = _with(CLASS_TRAIN, TEST_RECORDS, MODEL, TOKENS) + """,
total AS (SELECT sum(n_docs)::DOUBLE AS n FROM classes),
by_word AS (SELECT word, sum(doc_freq)::DOUBLE AS n FROM words GROUP BY word),
cells AS (
  SELECT v.word, v.n AS n_word, c.n_docs, coalesce(w.doc_freq, 0)::DOUBLE AS n
  FROM by_word v CROSS JOIN classes c LEFT JOIN words w ON w.word = v.word AND w.label = c.label),
information AS (
  SELECT word, round(sum(
    CASE WHEN c.n > 0 THEN c.n / t.n * ln(c.n * t.n / (n_docs * n_word)) ELSE 0 END
    + CASE WHEN n_docs > c.n THEN (n_docs - c.n) / t.n * ln((n_docs - c.n) * t.n / (n_docs * (t.n - n_word))) ELSE 0 END), 12) AS nats
  FROM cells c CROSS JOIN total t GROUP BY word),
ranks AS (SELECT word, row_number() OVER (ORDER BY nats DESC, word) AS rank FROM information),
sizes AS (SELECT unnest([100, 1000, 10000, 100000])::BIGINT AS max_words),
kept AS (SELECT s.max_words, t.doc_id, t.text, t.word FROM tokens t JOIN ranks r USING (word) JOIN sizes s ON r.rank <= s.max_words),
scored AS (
  SELECT s.max_words, l.doc_id, l.text, c.label,
         ln(c.prior) + coalesce(sum(CASE WHEN k.word IS NOT NULL THEN ln(coalesce(w.prob, c.unseen_prob)) END), 0) AS score
  FROM test_lines_distinct l CROSS JOIN classes c CROSS JOIN sizes s
  LEFT JOIN kept k ON k.max_words = s.max_words AND k.doc_id = l.doc_id AND k.text = l.text
  LEFT JOIN words w ON w.label = c.label AND w.word = k.word
  GROUP BY s.max_words, l.doc_id, l.text, c.label, c.prior),
chosen AS (SELECT max_words, doc_id, label FROM scored QUALIFY row_number() OVER (
  PARTITION BY max_words, doc_id ORDER BY round(score, 6) DESC, label DESC) = 1),
truth AS (SELECT doc_id, max(lower(trim(label, ' '))) AS label FROM test GROUP BY doc_id)
SELECT max_words, (SELECT count(*) FROM ranks WHERE rank <= max_words)::BIGINT AS n_words, count(*)::BIGINT AS n_total,
       count_if(c.label = t.label)::BIGINT AS n_correct, count_if(c.label = t.label)::DOUBLE / count(*) AS accuracy
FROM chosen c JOIN truth t USING (doc_id) WHERE t.label <> '' GROUP BY max_words"""
