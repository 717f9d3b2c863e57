"""Expected-result SQL (DuckDB dialect) for the revision-log and feedback queries.

Views: ``labelled_docs``, ``label_feedback``, ``doc_stream``, ``train_lines``
and ``test_lines``; the session time zone is UTC.
"""

from lexiclass.plans.lines_sql import (
    CLASS_TRAIN, CLASSIFY_FILES_CLEAN_LABELS_SQL, MODEL, SCORES, TEST_RECORDS, TOKENS, TRAIN_RECORDS, _with,
)

UPSERT_LABELLED_DOCS_SQL = """
SELECT doc_id, label, text, revised_at FROM labelled_docs
QUALIFY row_number() OVER (PARTITION BY doc_id
                           ORDER BY revised_at DESC, label DESC NULLS LAST, text DESC NULLS LAST) = 1"""

LABEL_REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT doc_id, label, text, revised_at FROM labelled_docs),
o AS (
  SELECT *, lag(label) OVER w AS prev, row_number() OVER w AS rn FROM d
  WINDOW w AS (PARTITION BY doc_id ORDER BY revised_at, label ASC NULLS FIRST, text ASC NULLS FIRST))
SELECT doc_id, count(*)::BIGINT AS n_revisions,
       count_if(rn > 1 AND prev IS DISTINCT FROM label)::BIGINT AS n_label_changes,
       list(label ORDER BY revised_at, label ASC NULLS FIRST, text ASC NULLS FIRST)[1] AS first_label,
       list(label ORDER BY revised_at DESC, label DESC NULLS LAST, text DESC NULLS LAST)[1] AS current_label
FROM o GROUP BY doc_id"""

FEEDBACK_LABEL_CONFLICTS_SQL = """
SELECT doc_id, count(*)::BIGINT AS n_labels, list_sort(list_distinct(list(label))) AS labels
FROM label_feedback WHERE label IS NOT NULL
GROUP BY doc_id HAVING count(DISTINCT label) >= 2"""

_CURRENT = r"""
current AS (
  SELECT doc_id, label, regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text FROM labelled_docs
  QUALIFY row_number() OVER (PARTITION BY doc_id
                             ORDER BY revised_at DESC, label DESC NULLS LAST, text DESC NULLS LAST) = 1)"""

# The model CTEs read a view named ``train``; these variants train on table rows.
_CURRENT_TRAIN = "train AS (SELECT doc_id, label, text FROM current WHERE label IS NOT NULL)"

CLASSIFY_UNLABELLED_DOCS_SQL = _with(
    _CURRENT, _CURRENT_TRAIN, MODEL,
    "test AS (SELECT doc_id, label, text FROM current WHERE label IS NULL)", TOKENS, SCORES,
) + "SELECT doc_id, predicted, score FROM best"

EVALUATE_TABLE_CORPUS_SQL = _with(
    _CURRENT,
    "labelled AS (SELECT * FROM current WHERE label IS NOT NULL)",
    "train AS (SELECT * FROM labelled WHERE right(doc_id, 1) NOT IN ('0', '5'))",
    MODEL,
    "test AS (SELECT * FROM labelled WHERE right(doc_id, 1) IN ('0', '5'))",
    TOKENS, SCORES,
) + """
SELECT count_if(b.predicted = t.label)::BIGINT AS n_correct, count(*)::BIGINT AS n_total,
       CASE WHEN count(*) > 0 THEN count_if(b.predicted = t.label)::DOUBLE / count(*) END AS accuracy
FROM best b JOIN test t USING (doc_id)"""

_FEEDBACK_DOCS = r"""
fb_label AS (
  SELECT doc_id, label FROM label_feedback WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY given_at DESC, label DESC) = 1),
fb_docs AS (
  SELECT m.doc_id::VARCHAR AS doc_id, f.label,
         regexp_replace(coalesce(m.text, ''), '[\r\n]', ' ', 'g') AS text
  FROM (SELECT doc_id, text FROM doc_stream QUALIFY row_number() OVER (
          PARTITION BY doc_id ORDER BY received_at, sent_at DESC NULLS LAST, channel DESC, text DESC NULLS LAST) = 1) m
  JOIN fb_label f USING (doc_id))"""

_RETRAINED = _with(
    TRAIN_RECORDS.replace("train AS (", "line_train AS ("), _FEEDBACK_DOCS,
    "train AS (SELECT doc_id, label, text FROM line_train UNION ALL SELECT doc_id, label, text FROM fb_docs)",
    MODEL,
)

RETRAIN_WITH_FEEDBACK_SQL = _RETRAINED + "SELECT label, n_docs, prior, unseen_prob FROM classes"

MODEL_COMPACTION_SQL = _RETRAINED + "SELECT label, word, doc_freq, prob FROM words"

STREAM_MODEL_COUNTS_SQL = _with(
    _FEEDBACK_DOCS, "train AS (SELECT doc_id, label, text FROM fb_docs)", MODEL,
) + "SELECT label, n_docs, prior, unseen_prob FROM classes"

STREAM_LATEST_FEEDBACK_LABEL_SQL = """
WITH f AS (SELECT * FROM label_feedback WHERE label IS NOT NULL),
b AS (SELECT doc_id, label, given_at FROM f
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY given_at DESC, label DESC) = 1),
a AS (SELECT doc_id, count(*)::BIGINT AS n_labels, count(DISTINCT annotator)::BIGINT AS n_annotators
      FROM f GROUP BY doc_id)
SELECT b.doc_id, b.label, b.given_at, a.n_labels, a.n_annotators FROM b JOIN a USING (doc_id)"""

STREAM_DEDUP_DOCS_SQL = """
SELECT doc_id, sent_at, received_at, channel, text FROM doc_stream
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at) = 1"""

STREAM_LATE_ARRIVALS_SQL = """
WITH f AS (SELECT doc_id, sent_at, received_at FROM doc_stream
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at) = 1),
l AS (SELECT sent_at, epoch_us(received_at) - epoch_us(sent_at) AS late FROM f WHERE sent_at IS NOT NULL)
SELECT CAST(sent_at AS DATE) AS day,
       CASE WHEN late < 60000000 THEN 'on_time' WHEN late < 3600000000 THEN 'minutes'
            WHEN late < 86400000000 THEN 'hours' ELSE 'days' END AS band,
       count(*)::BIGINT AS n_docs
FROM l GROUP BY ALL"""

APPROX_STREAM_DISTINCT_DOCS_HOURLY_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT doc_id)::DOUBLE AS n_ids_est
FROM doc_stream GROUP BY ALL"""

# Streamed messages, once per id, scored with the line model.
_STREAM_SCORED = [
    TRAIN_RECORDS, MODEL,
    r"""arrivals AS (
  SELECT doc_id, sent_at, received_at AS first_received_at, channel,
         regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text
  FROM doc_stream QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at) = 1)""",
    "test AS (SELECT doc_id, '' AS label, text FROM arrivals)",
    TOKENS, SCORES,
    """classified AS (
  SELECT a.doc_id, a.sent_at, a.channel, a.first_received_at, b.predicted, b.score
  FROM arrivals a JOIN best b USING (doc_id))""",
]

STREAM_CLASSIFY_DOCS_SQL = _with(*_STREAM_SCORED) + "SELECT * FROM classified"

STREAM_HOURLY_CLASS_VOLUME_SQL = _with(*_STREAM_SCORED) + """
SELECT date_trunc('hour', sent_at) AS window_start, predicted, count(*)::BIGINT AS n_docs
FROM classified
WHERE sent_at IS NOT NULL AND epoch_us(first_received_at) - epoch_us(sent_at) <= 7 * 86400000000
GROUP BY ALL"""

STREAM_CHANNEL_CLASS_MIX_SQL = _with(*_STREAM_SCORED) + """
SELECT channel, predicted, count(*)::BIGINT AS n_docs,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM classified GROUP BY channel, predicted"""

CLASS_PRIOR_DRIFT_SQL = _with(*_STREAM_SCORED) + """
SELECT c.label, c.prior, coalesce(p.n, 0)::BIGINT AS n_predicted,
       coalesce(p.n, 0)::DOUBLE / nullif((SELECT count(*) FROM classified), 0) AS stream_share,
       coalesce(p.n, 0)::DOUBLE / nullif((SELECT count(*) FROM classified), 0) - c.prior AS drift
FROM classes c LEFT JOIN (SELECT predicted, count(*) AS n FROM classified GROUP BY predicted) p
  ON p.predicted = c.label"""

STREAM_FEEDBACK_ACCURACY_DAILY_SQL = _with(*_STREAM_SCORED) + """,
fb_truth AS (
  SELECT f.doc_id, f.label FROM label_feedback f JOIN classified c USING (doc_id)
  WHERE f.label IS NOT NULL AND c.sent_at IS NOT NULL
    AND epoch_us(f.given_at) <= epoch_us(c.sent_at) + 30 * 86400000000
  QUALIFY row_number() OVER (PARTITION BY f.doc_id ORDER BY f.given_at DESC, f.label DESC) = 1)
SELECT CAST(c.sent_at AS DATE) AS day, count(*)::BIGINT AS n_labelled,
       count_if(c.predicted = t.label)::BIGINT AS n_correct,
       count_if(c.predicted = t.label)::DOUBLE / count(*) AS accuracy
FROM classified c JOIN fb_truth t USING (doc_id) GROUP BY ALL"""

STREAM_HOURLY_CLASS_VOLUME_WATERMARKED_SQL = _with(
    TRAIN_RECORDS, MODEL,
    r"""arrivals AS (
  SELECT doc_id || '@' || date_trunc('hour', sent_at) AS doc_id, date_trunc('hour', sent_at) AS window_start,
         regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text
  FROM doc_stream WHERE epoch_us(received_at) - epoch_us(sent_at) <= 7 * 86400000000
  QUALIFY row_number() OVER (PARTITION BY doc_id, date_trunc('hour', sent_at)
                             ORDER BY received_at, sent_at DESC, channel DESC, text DESC NULLS LAST) = 1)""",
    "test AS (SELECT doc_id, '' AS label, text FROM arrivals)",
    TOKENS, SCORES,
) + """
SELECT window_start, predicted, count(*)::BIGINT AS n_docs,
       epoch_us(window_start) + 3600000000 + 7 * 86400000000 <= (SELECT max(epoch_us(received_at)) FROM doc_stream) AS is_final
FROM arrivals JOIN best USING (doc_id) GROUP BY window_start, predicted"""

COMPARE_RETRAINED_MODEL_SQL = "WITH old AS (" + CLASSIFY_FILES_CLEAN_LABELS_SQL + "), new AS (" + _with(
    _FEEDBACK_DOCS,
    CLASS_TRAIN.replace("FROM line_train WHERE", "FROM (SELECT * EXCLUDE (line) FROM line_train UNION ALL SELECT * FROM fb_docs) WHERE"),
    TEST_RECORDS, MODEL, TOKENS, SCORES,
) + """SELECT doc_id, predicted FROM best)
SELECT label, count(*)::BIGINT AS n_total, count_if(old.predicted = label)::BIGINT AS n_correct_old,
       count_if(new.predicted = label)::BIGINT AS n_correct_new,
       count_if(old.predicted <> label AND new.predicted = label)::BIGINT AS n_fixed,
       count_if(old.predicted = label AND new.predicted <> label)::BIGINT AS n_broken
FROM old JOIN new USING (doc_id) WHERE label <> '' GROUP BY label"""
