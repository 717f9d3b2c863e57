"""Expected-result SQL (DuckDB dialect) for the line-table queries.

Each constant states, over views named ``train_lines`` and ``test_lines``,
what the query of the same name in :mod:`lexiclass.plans.lines` returns,
using the literal per-token formula rather than the rewritten one.  Tests
run both and compare.
"""

# Well-formed training lines cut into fields.
TRAIN_RECORDS = """
train_p AS (SELECT value, instr(value, ':') AS i, instr(value, ',') AS k FROM train_lines),
train AS (
  SELECT CASE WHEN i > 0 THEN substr(value, 1, i - 1) END AS doc_id,
         substr(value, i + 1, k - i - 1) AS label,
         substr(value, k + 1) AS text,
         value AS line
  FROM train_p WHERE k > 0 AND NOT (i > 0 AND k < i))"""

# Well-formed test lines that carry an id.
TEST_RECORDS = """
test_p AS (SELECT value, instr(value, ':') AS i, instr(value, ',') AS k FROM test_lines),
test AS (
  SELECT substr(value, 1, i - 1) AS doc_id,
         substr(value, i + 1, k - i - 1) AS label,
         substr(value, k + 1) AS text
  FROM test_p WHERE k > 0 AND i > 0 AND k > i)"""

MODEL = """
classes AS (
  SELECT label, count(*)::BIGINT AS n_docs,
         count(*)::DOUBLE / (SELECT count(*) FROM train) AS prior,
         1.0 / (count(*) + 2) AS unseen_prob
  FROM train GROUP BY label),
terms AS (
  SELECT doc_id, label,
         unnest(list_distinct(regexp_extract_all(text, '[^ \t\n\r\f]+'))) AS word
  FROM train),
words AS (
  SELECT t.label, t.word, count(*)::BIGINT AS doc_freq,
         (count(*) + 1)::DOUBLE / (any_value(c.n_docs) + 2) AS prob
  FROM terms t JOIN classes c USING (label) GROUP BY t.label, t.word)"""

TOKENS = """
test_lines_distinct AS (SELECT DISTINCT doc_id, text FROM test),
tokens AS (
  SELECT doc_id, text,
         unnest(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM test_lines_distinct)"""

SCORES = """
scores AS (
  SELECT l.doc_id, l.text, c.label,
         ln(c.prior) + coalesce(sum(CASE WHEN t.doc_id IS NOT NULL THEN ln(coalesce(w.prob, c.unseen_prob)) END), 0) AS score
  FROM test_lines_distinct l CROSS JOIN classes c
  LEFT JOIN tokens t ON t.doc_id = l.doc_id AND t.text = l.text
  LEFT JOIN words w ON w.label = c.label AND w.word = t.word
  GROUP BY l.doc_id, l.text, c.label, c.prior),
best AS (
  SELECT doc_id, label AS predicted, score FROM scores
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label DESC, score DESC) = 1),
truth AS (SELECT doc_id, max(label) AS label FROM test GROUP BY doc_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CLASS_DOC_COUNTS_SQL = _with(TRAIN_RECORDS) + "SELECT label, count(*)::BIGINT AS n_docs FROM train GROUP BY label"

CLASS_WORD_DOC_COUNTS_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT label, word, doc_freq FROM words"

CLASS_PRIORS_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT label, prior FROM classes"

WORD_LIKELIHOODS_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT label, word, prob FROM words"

UNSEEN_LIKELIHOODS_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT label, unseen_prob AS prob FROM classes"

LIKELIHOOD_TABLE_SQL = _with(TRAIN_RECORDS, MODEL) + (
    "SELECT label, word, prob FROM words "
    "UNION ALL SELECT label, NULL AS word, unseen_prob AS prob FROM classes"
)

FIT_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT label, n_docs, prior, unseen_prob FROM classes"

TRAINING_TERMS_SQL = _with(TRAIN_RECORDS, MODEL) + "SELECT doc_id, label, word FROM terms"

DOC_LABELS_SQL = _with(TEST_RECORDS) + "SELECT doc_id, label FROM test"

SCORING_TOKENS_SQL = _with(TEST_RECORDS) + """
SELECT doc_id, (pos - 1)::INTEGER AS pos, word FROM (
  SELECT doc_id, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT doc_id,
               CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM test))"""

CLASS_SCORES_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES) + (
    "SELECT doc_id, text, label, score FROM scores"
)

PREDICT_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES) + (
    "SELECT doc_id, predicted, score FROM best"
)

ACCURACY_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES) + """
SELECT count_if(b.predicted = t.label)::BIGINT AS n_correct, count(*)::BIGINT AS n_total,
       CASE WHEN count(*) > 0 THEN count_if(b.predicted = t.label)::DOUBLE / count(*) END AS accuracy
FROM best b JOIN truth t USING (doc_id)"""

CORRECT_PREDICTIONS_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES) + (
    "SELECT b.doc_id FROM best b JOIN truth t ON b.doc_id = t.doc_id AND b.predicted = t.label"
)

CONFUSION_MATRIX_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES) + """
SELECT t.label, b.predicted, count(*)::BIGINT AS n_docs
FROM best b JOIN truth t USING (doc_id) GROUP BY t.label, b.predicted"""

VOCABULARY_DOC_FREQ_SQL = _with(TRAIN_RECORDS, MODEL) + """
SELECT word, count(*)::BIGINT AS doc_freq, count(DISTINCT label)::BIGINT AS n_classes
FROM terms GROUP BY word"""

CLASS_VOCABULARY_SIZES_SQL = _with(TRAIN_RECORDS, MODEL) + """
SELECT c.label, c.n_docs,
       coalesce((SELECT count(*) FROM words w WHERE w.label = c.label), 0)::BIGINT AS n_words,
       (SELECT count(*) FROM train t WHERE t.label = c.label
          AND len(regexp_extract_all(t.text, '[^ \t\n\r\f]+')) = 0)::BIGINT AS n_wordless
FROM classes c"""

TOP_WORDS_PER_CLASS_SQL = _with(TRAIN_RECORDS, MODEL) + """
SELECT label, rank::INTEGER AS rank, word, doc_freq, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, word ASC) AS rank FROM words)
WHERE rank <= 10"""

DOC_TERM_FREQUENCIES_SQL = _with(TEST_RECORDS, TOKENS) + (
    "SELECT doc_id, word, count(*)::BIGINT AS tf FROM tokens GROUP BY doc_id, word"
)

DOCUMENT_TOKEN_COUNTS_SQL = _with(TEST_RECORDS, TOKENS) + """
SELECT l.doc_id, count(*)::BIGINT AS n_lines,
       sum(len(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(text, ' '), ' ') END))::BIGINT AS n_tokens,
       sum(len(list_filter(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(text, ' '), ' ') END, lambda x: x = '')))::BIGINT AS n_empty,
       any_value(d.n_distinct)::BIGINT AS n_distinct
FROM test_lines_distinct l
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS n_distinct FROM tokens GROUP BY doc_id) d
  ON d.doc_id = l.doc_id
GROUP BY l.doc_id"""

REPEATED_TEST_IDS_SQL = _with(TEST_RECORDS) + """
SELECT doc_id, count(*)::BIGINT AS n_lines, count(DISTINCT text)::BIGINT AS n_texts,
       count(DISTINCT label)::BIGINT AS n_labels
FROM test GROUP BY doc_id HAVING count(*) >= 2"""

TRAIN_TEST_ID_OVERLAP_SQL = _with(TRAIN_RECORDS, TEST_RECORDS) + """
SELECT a.doc_id, a.n_train, b.n_test,
       EXISTS (SELECT 1 FROM train x JOIN test y ON x.doc_id = y.doc_id AND x.text = y.text
               WHERE x.doc_id = a.doc_id) AS same_text
FROM (SELECT doc_id, count(*)::BIGINT AS n_train FROM train WHERE doc_id IS NOT NULL GROUP BY doc_id) a
JOIN (SELECT doc_id, count(*)::BIGINT AS n_test FROM test GROUP BY doc_id) b USING (doc_id)"""

UNSEEN_TEST_LABELS_SQL = _with(TRAIN_RECORDS, TEST_RECORDS) + """
SELECT label, count(*)::BIGINT AS n_lines, count(DISTINCT doc_id)::BIGINT AS n_ids
FROM test WHERE label NOT IN (SELECT label FROM train) GROUP BY label"""

CORPUS_CLASS_PROFILE_SQL = _with(TRAIN_RECORDS) + """
SELECT label, count(*)::BIGINT AS n_lines, (count(*) - count(DISTINCT line))::BIGINT AS n_copies,
       count(DISTINCT doc_id)::BIGINT AS n_ids,
       avg(len(list_distinct(regexp_extract_all(text, '[^ \t\n\r\f]+'))))::DOUBLE AS mean_words,
       max(len(list_distinct(regexp_extract_all(text, '[^ \t\n\r\f]+'))))::BIGINT AS max_words
FROM train GROUP BY label"""

LINE_FORMAT_REPORT_SQL = """
WITH r AS (
  SELECT 'train' AS origin, value,
         CASE WHEN instr(value, ',') = 0 THEN 'no_comma'
              WHEN instr(value, ':') > 0 AND instr(value, ',') < instr(value, ':') THEN 'comma_before_colon'
              ELSE 'ok' END AS reason
  FROM train_lines
  UNION ALL
  SELECT 'test' AS origin, value,
         CASE WHEN instr(value, ',') = 0 THEN 'no_comma'
              WHEN instr(value, ':') > 0 AND instr(value, ',') < instr(value, ':') THEN 'comma_before_colon'
              WHEN instr(value, ':') = 0 THEN 'no_id'
              ELSE 'ok' END AS reason
  FROM test_lines)
SELECT origin, reason, count(*)::BIGINT AS n_lines, count(DISTINCT value)::BIGINT AS n_distinct
FROM r GROUP BY origin, reason"""

QUARANTINE_MALFORMED_LINES_SQL = """
SELECT origin, line, reason FROM (
  SELECT 'train' AS origin, value AS line,
         CASE WHEN instr(value, ',') = 0 THEN 'no_comma'
              WHEN instr(value, ':') > 0 AND instr(value, ',') < instr(value, ':') THEN 'comma_before_colon'
              END AS reason
  FROM train_lines
  UNION ALL
  SELECT 'test' AS origin, value AS line,
         CASE WHEN instr(value, ',') = 0 THEN 'no_comma'
              WHEN instr(value, ':') > 0 AND instr(value, ',') < instr(value, ':') THEN 'comma_before_colon'
              WHEN instr(value, ':') = 0 THEN 'no_id'
              END AS reason
  FROM test_lines)
WHERE reason IS NOT NULL"""

OOV_TOKEN_RATES_SQL = _with(TRAIN_RECORDS, MODEL, TEST_RECORDS, TOKENS) + """
SELECT l.doc_id, coalesce(o.n_tokens, 0)::BIGINT AS n_tokens, coalesce(o.n_oov, 0)::BIGINT AS n_oov,
       CASE WHEN coalesce(o.n_tokens, 0) > 0 THEN o.n_oov::DOUBLE / o.n_tokens END AS oov_rate
FROM (SELECT DISTINCT doc_id FROM test_lines_distinct) l
LEFT JOIN (
  SELECT doc_id, count(*) AS n_tokens,
         count_if(word NOT IN (SELECT word FROM terms)) AS n_oov
  FROM tokens GROUP BY doc_id) o USING (doc_id)"""

_ALL = (TRAIN_RECORDS, TEST_RECORDS, MODEL, TOKENS, SCORES)

READ_LINES_SQL = "SELECT value FROM train_lines"

CLASSIFY_FILES_SQL = _with(*_ALL) + (
    "SELECT b.doc_id, t.label, b.predicted, b.score FROM best b JOIN truth t USING (doc_id)"
)

EVALUATE_FILES_SQL = ACCURACY_SQL

TRAIN_MODEL_FILES_SQL = FIT_SQL

SCORE_WITH_SAVED_MODEL_SQL = PREDICT_SQL

TOKEN_LIKELIHOODS_SQL = _with(TRAIN_RECORDS, TEST_RECORDS, MODEL) + """
SELECT t.doc_id, (t.pos - 1)::INTEGER AS pos, t.word, c.label, coalesce(w.prob, c.unseen_prob) AS prob
FROM (SELECT doc_id, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos
      FROM (SELECT doc_id,
                   CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM test)) t
CROSS JOIN classes c
LEFT JOIN words w ON w.label = c.label AND w.word = t.word"""

_RANKED = """,
class_best AS (SELECT doc_id, label, max(score) AS score FROM scores GROUP BY doc_id, label),
ranked AS (
  SELECT doc_id, label, score,
         row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label DESC, score DESC) AS rank
  FROM class_best)
"""

TOP_THREE_CLASSES_SQL = _with(*_ALL) + _RANKED + (
    "SELECT doc_id, rank::INTEGER AS rank, label, score FROM ranked WHERE rank <= 3"
)

PREDICTION_MARGIN_SQL = _with(*_ALL) + _RANKED + """
SELECT doc_id, max(CASE WHEN rank = 1 THEN label END) AS predicted,
       max(CASE WHEN rank = 1 THEN score END) - max(CASE WHEN rank = 2 THEN score END) AS margin
FROM ranked GROUP BY doc_id"""

MISCLASSIFIED_DOCS_SQL = _with(*_ALL) + """
SELECT b.doc_id, t.label, b.predicted, b.score,
       (SELECT max(s.score) FROM scores s WHERE s.doc_id = b.doc_id AND s.label = t.label) AS true_score
FROM best b JOIN truth t USING (doc_id) WHERE b.predicted <> t.label"""

PER_CLASS_METRICS_SQL = _with(*_ALL) + """,
rows AS (SELECT t.label, b.predicted FROM best b JOIN truth t USING (doc_id)),
cls AS (SELECT label AS cls FROM rows UNION SELECT predicted FROM rows)
SELECT label, tp, n_true, n_pred,
       tp::DOUBLE / nullif(n_pred, 0) AS precision,
       tp::DOUBLE / nullif(n_true, 0) AS recall,
       2.0 * tp / (n_true + n_pred) AS f1
FROM (
  SELECT c.cls AS label,
         (SELECT count(*) FROM rows r WHERE r.label = c.cls AND r.predicted = c.cls)::BIGINT AS tp,
         (SELECT count(*) FROM rows r WHERE r.label = c.cls)::BIGINT AS n_true,
         (SELECT count(*) FROM rows r WHERE r.predicted = c.cls)::BIGINT AS n_pred
  FROM cls c)"""

ACCURACY_BY_LENGTH_SQL = _with(*_ALL) + """,
lengths AS (
  SELECT doc_id, max(len(CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(text, ' '), ' ') END)) AS n
  FROM test_lines_distinct GROUP BY doc_id),
banded AS (
  SELECT CASE WHEN l.n < 10 THEN '0-9' WHEN l.n < 100 THEN '10-99' WHEN l.n < 1000 THEN '100-999'
              ELSE '1000+' END AS band, b.predicted = t.label AS hit
  FROM best b JOIN truth t USING (doc_id) JOIN lengths l USING (doc_id))
SELECT band, count(*)::BIGINT AS n_total, count_if(hit)::BIGINT AS n_correct,
       count_if(hit)::DOUBLE / count(*) AS accuracy
FROM banded GROUP BY band"""

INCREMENTAL_MODEL_UPDATE_SQL = """
WITH """ + TRAIN_RECORDS.replace("train AS (", "line_train AS (") + """,
batch_p AS (SELECT value, instr(value, ':') AS i, instr(value, ',') AS k FROM test_lines),
batch AS (
  SELECT CASE WHEN i > 0 THEN substr(value, 1, i - 1) END AS doc_id,
         substr(value, i + 1, k - i - 1) AS label, substr(value, k + 1) AS text
  FROM batch_p WHERE k > 0 AND NOT (i > 0 AND k < i)),
train AS (SELECT doc_id, label, text FROM line_train
          UNION ALL SELECT doc_id, label, text FROM batch WHERE label <> ''),""" + MODEL + """
SELECT label, word, doc_freq, prob FROM words"""

POSTERIOR_PROBABILITIES_SQL = _with(*_ALL) + """,
chosen AS (
  SELECT s.doc_id, max(s.text) AS text
  FROM scores s JOIN best b ON s.doc_id = b.doc_id AND s.label = b.predicted
                            AND round(s.score, 6) = round(b.score, 6)
  GROUP BY s.doc_id),
picked AS (SELECT s.doc_id, s.label, s.score FROM scores s JOIN chosen c ON s.doc_id = c.doc_id AND s.text = c.text)
SELECT doc_id, label, e / sum(e) OVER (PARTITION BY doc_id) AS posterior
FROM (SELECT doc_id, label, exp(score - max(score) OVER (PARTITION BY doc_id)) AS e FROM picked)"""

MACRO_METRICS_SQL = _with(*_ALL) + """,
rows AS (SELECT t.label, b.predicted FROM best b JOIN truth t USING (doc_id)),
cls AS (SELECT label AS cls FROM rows UNION SELECT predicted FROM rows),
counts AS (
  SELECT c.cls,
         (SELECT count(*) FROM rows r WHERE r.label = c.cls AND r.predicted = c.cls) AS tp,
         (SELECT count(*) FROM rows r WHERE r.label = c.cls) AS n_true,
         (SELECT count(*) FROM rows r WHERE r.predicted = c.cls) AS n_pred
  FROM cls c),
per_class AS (
  SELECT tp::DOUBLE / nullif(n_pred, 0) AS precision, tp::DOUBLE / nullif(n_true, 0) AS recall,
         2.0 * tp / (n_true + n_pred) AS f1
  FROM counts)
SELECT count(*)::BIGINT AS n_classes, avg(precision) AS macro_precision, avg(recall) AS macro_recall,
       avg(f1) AS macro_f1,
       (SELECT count_if(predicted = label)::DOUBLE / nullif(count(*), 0) FROM rows) AS accuracy
FROM per_class"""

# Training lines with classes for labels, without empty and stray ones.
CLASS_TRAIN = TRAIN_RECORDS.replace("train AS (", "line_train AS (") + """,
named AS (SELECT doc_id, lower(trim(label, ' ')) AS label, text FROM line_train WHERE trim(label, ' ') <> ''),
train AS (
  SELECT * FROM named WHERE label IN (
    SELECT label FROM named GROUP BY label HAVING count(*) * 1000 >= (SELECT count(*) FROM named)))"""

CLASSIFY_FILES_CLEAN_LABELS_SQL = _with(CLASS_TRAIN, TEST_RECORDS, MODEL, TOKENS, SCORES) + """
SELECT doc_id, t.label, b.predicted, b.score
FROM (SELECT doc_id, max(lower(trim(label, ' '))) AS label FROM test GROUP BY doc_id) t
LEFT JOIN best b USING (doc_id)"""

EXPLAIN_PREDICTIONS_SQL = _with(CLASS_TRAIN, TEST_RECORDS, MODEL, TOKENS, SCORES) + """,
chosen AS (
  SELECT s.doc_id, max(s.text) AS text
  FROM scores s JOIN best b ON s.doc_id = b.doc_id AND s.label = b.predicted
                            AND round(s.score, 6) = round(b.score, 6)
  GROUP BY s.doc_id),
ranked AS (
  SELECT s.doc_id, s.text, s.label, row_number() OVER (
    PARTITION BY s.doc_id ORDER BY round(s.score, 6) DESC, s.label DESC) AS place
  FROM scores s JOIN chosen c ON s.doc_id = c.doc_id AND s.text = c.text),
weights AS (
  SELECT p.doc_id, p.label AS predicted, r.label AS runner_up, t.word,
         round(count(*) * (ln(any_value(coalesce(pw.prob, pc.unseen_prob))) - ln(any_value(coalesce(rw.prob, rc.unseen_prob)))), 6) AS weight
  FROM ranked p JOIN ranked r ON p.doc_id = r.doc_id AND p.place = 1 AND r.place = 2
  JOIN tokens t ON t.doc_id = p.doc_id AND t.text = p.text
  JOIN classes pc ON pc.label = p.label JOIN classes rc ON rc.label = r.label
  LEFT JOIN words pw ON pw.label = p.label AND pw.word = t.word
  LEFT JOIN words rw ON rw.label = r.label AND rw.word = t.word
  GROUP BY p.doc_id, p.label, r.label, t.word)
SELECT doc_id, rank::INTEGER AS rank, predicted, runner_up, word, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word) AS rank FROM weights) WHERE rank <= 10"""
