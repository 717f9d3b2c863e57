"""Restarts, idempotent merges, file round trips and sketch error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexiclass.operators import corpus as C
from lexiclass.operators import sketches as K
from lexiclass.operators import training as T
from lexiclass.operators.revisions import current_state, merge_revisions
from lexiclass.plans import files as J
from lexiclass.plans import lines as L
from lexiclass.session import work_dir
from lexiclass.sources import commit_log
from lexiclass.sources.lines import read_lines, write_lines
from lexiclass.sources.model_store import load_model, merge_batch, save_model
from lexiclass.sources.tables import read_table
from lexiclass.streaming import jobs as SJ
from lexiclass.streaming.sources import read_stream


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_line_files_round_trip(spark, base):
    folder = work_dir(spark, "lines")
    table = read_table(spark, base, "train_lines")
    write_lines(table.repartition(3), folder)
    back = read_lines(spark, folder)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_classify_files_equals_table_route_and_reruns_cleanly(spark, base):
    train, test = work_dir(spark, "train"), work_dir(spark, "test")
    write_lines(read_table(spark, base, "train_lines"), train)
    write_lines(read_table(spark, base, "test_lines"), test)
    out = work_dir(spark, "out")
    first = J.classify_files(spark, train, test, out)
    second = J.classify_files(spark, train, test, out)
    expected = L.classified(spark, base)
    assert second.count() == first.count() == expected.count()
    rounded = [F.col("doc_id"), F.col("label"), F.col("predicted"), F.round("score", 8).alias("score")]
    assert first.select(*rounded).exceptAll(expected.select(*rounded)).count() == 0
    assert commit_log.read_snapshot(spark, out, "predictions").count() == expected.count()


def test_classes_of_files_match_sql_and_ignore_spaces(spark, base):
    from lexiclass.plans.lines_sql import CLASSIFY_FILES_CLEAN_LABELS_SQL
    from tests.oracle import compare

    train, test, spaced, out = (work_dir(spark, name) for name in ("train", "test", "spaced", "out"))
    lines = read_table(spark, base, "train_lines")
    write_lines(lines, train)
    write_lines(lines.select(F.regexp_replace("value", "^([^:,]*):([^,]*),", "$1: $2  ,").alias("value")), spaced)
    write_lines(read_table(spark, base, "test_lines"), test)
    found = J.classify_files_by_class(spark, train, test, out)
    compare(found, base, CLASSIFY_FILES_CLEAN_LABELS_SQL)
    again = J.classify_files_by_class(spark, spaced, test, work_dir(spark, "out"))
    assert found.select("doc_id", "predicted").exceptAll(again.select("doc_id", "predicted")).count() == 0
    table = commit_log.read_snapshot(spark, f"{out}/reports", "label_classes")
    assert table.agg(F.sum("n_docs")).first()[0] == read_lines(spark, train).where(C.malformed_reason("value", False).isNull()).count()
    assert commit_log.read_snapshot(spark, f"{out}/reports", "accuracy").first().n_total == found.where("label != ''").count()


def test_saved_model_scores_like_training_in_place(spark, base):
    train = work_dir(spark, "train")
    write_lines(read_table(spark, base, "train_lines"), train)
    test = work_dir(spark, "test")
    write_lines(read_table(spark, base, "test_lines"), test)
    model = work_dir(spark, "model")
    J.train_model_files(spark, train, model)
    scored = J.score_with_saved_model(spark, model, test, work_dir(spark, "scored"))
    rounded = [F.col("doc_id"), F.col("predicted"), F.round("score", 8).alias("score")]
    assert scored.select(*rounded).exceptAll(L.predict(spark, base).select(*rounded)).count() == 0


def test_merging_a_batch_twice_counts_it_once(spark, base):
    store = work_dir(spark, "model")
    records = L.train_records(spark, base)
    save_model(spark, store, T.fit(records))
    batch = C.well_formed(read_table(spark, base, "test_lines")).where(F.col("label") != "")
    once = merge_batch(spark, store, "b1", T.class_doc_counts(batch), T.class_word_doc_counts(batch))
    twice = merge_batch(spark, store, "b1", T.class_doc_counts(batch), T.class_word_doc_counts(batch))
    assert once.words.exceptAll(twice.words).count() == 0
    together = T.fit(records.unionByName(batch))
    assert load_model(spark, store).classes.exceptAll(together.classes.select(*once.classes.columns)).count() == 0


def test_a_snapshot_is_never_committed_over_one_it_has_not_read(spark):
    table, rows = work_dir(spark, "snapshots"), spark.range(3)
    first = commit_log.commit(spark, table, {"rows": rows})
    second = commit_log.commit(spark, table, {"rows": rows}, based_on=first)
    with pytest.raises(RuntimeError, match="read it again"):
        commit_log.commit(spark, table, {"rows": rows}, based_on=first)
    assert commit_log.latest_attempt(spark, table) == second


def test_revision_merge_is_order_free_and_idempotent(spark, base):
    log = read_table(spark, base, "labelled_docs")
    march = log.where(F.month("revised_at") == 3)
    april = log.where(F.month("revised_at") != 3)
    whole = current_state(log)
    forward = merge_revisions(current_state(march), april)
    backward = merge_revisions(current_state(april), march)
    again = merge_revisions(forward, april)
    for other in (forward, backward, again):
        assert whole.exceptAll(other).count() == 0 and other.exceptAll(whole).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, base):
    # The arrival folder is filled from doc_stream in three parts, the latest arrivals first.
    source = work_dir(spark, "arrivals")
    messages = read_table(spark, base, "doc_stream")
    third = F.ntile(3).over(Window.orderBy(F.desc("received_at")))
    numbered = messages.withColumn("third", third).persist()
    parts = [numbered.where(F.col("third") == n).drop("third") for n in (1, 2, 3)]
    parts[0].coalesce(1).write.parquet(source)
    out, checkpoint = work_dir(spark, "out"), work_dir(spark, "checkpoint")
    SJ.dedup_messages(spark, read_stream(spark, source, max_files_per_trigger=1), out, checkpoint)
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        SJ.dedup_messages(spark, read_stream(spark, source, max_files_per_trigger=1), out, checkpoint)
    rows = SJ.current_rows(spark, out, "arrivals")
    n_ids = messages.select("doc_id").distinct().count()
    assert rows.count() == rows.select("doc_id").distinct().count() == n_ids
    first = messages.groupBy("doc_id").agg(F.min("received_at").alias("received_at"))
    assert first.exceptAll(rows.select("doc_id", "received_at")).count() == 0
    assert rows.exceptAll(messages.select(rows.columns).distinct()).count() == 0


def test_sketch_bounds(spark, base):
    records = L.train_records(spark, base)
    words = T.class_word_doc_counts(records)
    exact_sizes = {r.label: r.n for r in words.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in K.approx_class_vocabulary_sizes(records).collect():
        exact = exact_sizes.get(r.label, 0)
        if exact <= 100:
            assert r.n_words_est == exact
        else:
            assert abs(r.n_words_est - exact) <= 0.05 * exact
    n_docs = {r.label: r.n_docs for r in T.class_doc_counts(records).collect()}
    exact_df = {(r.label, r.word): r.doc_freq for r in words.collect()}
    sketched = K.sketched_word_counts(records).collect()
    assert len(sketched) == len(exact_df)
    within = sum(r.doc_freq_est <= exact_df[(r.label, r.word)] + 0.001 * n_docs[r.label] for r in sketched)
    assert all(r.doc_freq_est >= exact_df[(r.label, r.word)] for r in sketched)
    assert within >= 0.99 * len(sketched)
    top = K.approx_top_words(records).collect()
    for r in top:
        assert abs(r.doc_freq_est - exact_df[(r.label, r.word)]) <= 0.001 * n_docs[r.label] + 1


def test_score_quantiles_are_actual_scores(spark, base):
    preds = L.predict(spark, base)
    q = K.approx_score_quantiles(preds).collect()
    scores = {}
    for r in preds.collect():
        scores.setdefault(r.predicted, []).append(r.score)
    for r in q:
        values = sorted(scores[r.predicted])
        assert r.n_docs == len(values)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in values
            rank = values.index(v) + 1
            assert abs(rank - p * len(values)) <= max(1, 0.01 * len(values)) + 1


def test_cross_validation_folds_cover_every_id(spark, base):
    rows = L.train_records(spark, base).where(F.col("doc_id").isNotNull())
    from lexiclass.plans.model_updates import cross_validate

    folds = cross_validate(rows).collect()
    assert sum(r.n_total for r in folds) == rows.select("doc_id").distinct().count()
    ids = rows.select("doc_id").distinct().count()
    for r in folds:
        assert 0.15 * ids <= r.n_total <= 0.25 * ids


def test_sampled_accuracy_is_close(spark, base):
    exact = L.accuracy(spark, base).first().accuracy
    est = L.sampled_accuracy(spark, base).first()
    bound = 4 * (exact * (1 - exact) / max(est.n_sampled, 1)) ** 0.5 + 0.01
    assert est.n_sampled > 0 and abs(est.accuracy_est - exact) <= bound


def test_documents_round_trip_matches_table_route(spark, data_root):
    from lexiclass.plans import documents as D

    base = os.path.join(data_root, "sf0.01")
    files = D.documents_lines_roundtrip(spark, base).select(
        F.col("doc_id").cast("bigint"), "predicted", F.round("score", 8).alias("score"))
    table = D.classify_documents_by_lang(spark, base).select("doc_id", "predicted", F.round("score", 8).alias("score"))
    assert files.exceptAll(table).count() == 0 and table.exceptAll(files).count() == 0


def test_cross_validation_equals_one_model_per_fold(spark, data_root):
    from lexiclass.operators import evaluation as E
    from lexiclass.operators import scoring as S
    from lexiclass.plans.model_updates import cross_validate, fold_of

    for folder in ("sf0.01", "odd"):
        records = L.train_records(spark, os.path.join(data_root, folder)).where(F.col("doc_id").isNotNull())
        fast = {r.fold: (r.n_total, r.n_correct) for r in cross_validate(records).collect()}
        with_fold = records.withColumn("fold", fold_of("doc_id"))
        for fold in range(5):
            train = with_fold.where(F.col("fold") != fold)
            test = with_fold.where(F.col("fold") == fold)
            acc = E.accuracy(S.predict(test, T.fit(train)), C.true_labels(test)).first()
            assert fast[fold] == (acc.n_total, acc.n_correct)


def test_quarantine_keeps_every_line(spark, data_root):
    from tests.oracle import compare
    from lexiclass.plans import lines_sql as LS

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        train, test = work_dir(spark, "train"), work_dir(spark, "test")
        write_lines(read_table(spark, base, "train_lines"), train)
        write_lines(read_table(spark, base, "test_lines"), test)
        out = work_dir(spark, "quarantine")
        quarantine = J.quarantine_lines(spark, train, test, out)
        compare(quarantine, base, LS.QUARANTINE_MALFORMED_LINES_SQL)
        corpus = commit_log.read_snapshot(spark, out, "corpus")
        total = read_table(spark, base, "train_lines").count() + read_table(spark, base, "test_lines").count()
        assert corpus.count() + quarantine.count() == total


def test_approx_top_words_are_near_the_top(spark, data_root):
    for folder in ("sf0.01", "odd"):
        records = L.train_records(spark, os.path.join(data_root, folder))
        n_docs = {r.label: r.n_docs for r in T.class_doc_counts(records).collect()}
        by_class = {}
        for r in T.class_word_doc_counts(records).collect():
            by_class.setdefault(r.label, {})[r.word] = r.doc_freq
        returned = {}
        for r in K.approx_top_words(records).collect():
            returned.setdefault(r.label, set()).add(r.word)
        for label, words in by_class.items():
            got = returned.get(label, set())
            if len(words) < 10:
                assert got == set(words)
                continue
            assert len(got) == 10
            tenth = sorted(words.values(), reverse=True)[9]
            for word in got:
                assert words[word] >= tenth - 0.002 * n_docs[label] - 2


def test_live_model_in_one_batch_equals_retrained_model(spark, data_root):
    from lexiclass.functions.text import clean_table_text
    from lexiclass.operators import scoring as S
    from lexiclass.plans import streams as ST
    from lexiclass.plans.model_updates import feedback_corpus

    base = os.path.join(data_root, "odd")
    live = ST.stream_classify_live_model(spark, base).select(
        "doc_id", "predicted", F.round("score", 8).alias("score"))
    messages = read_table(spark, base, "doc_stream")
    extra = feedback_corpus(messages, read_table(spark, base, "label_feedback"))
    model = T.fit(L.train_records(spark, base).select("doc_id", "label", "text").unionByName(
        extra.select(F.col("doc_id").cast("string").alias("doc_id"), "label", "text")))
    first = messages.groupBy("doc_id").agg(F.min_by("text", "received_at").alias("text"))
    expected = S.predict(first.select("doc_id", clean_table_text("text").alias("text")), model).select(
        "doc_id", "predicted", F.round("score", 8).alias("score"))
    assert live.count() == expected.count()
    assert live.exceptAll(expected).count() == 0


def test_upsert_job_applies_batches_in_any_order_once(spark, base):
    from lexiclass.plans.table_corpus import upsert_revisions

    log = read_table(spark, base, "labelled_docs")
    march = log.where(F.month("revised_at") == 3)
    later = log.where(F.month("revised_at") != 3)
    whole = current_state(log)
    for first, second in ((march, later), (later, march)):
        table = work_dir(spark, "current")
        upsert_revisions(spark, table, first)
        upsert_revisions(spark, table, second)
        result = upsert_revisions(spark, table, second)
        assert result.exceptAll(whole).count() == 0 and whole.exceptAll(result).count() == 0


def test_classifying_stream_restart_emits_each_id_once(spark, base):
    from lexiclass.plans.streams import _line_model

    source = work_dir(spark, "arrivals")
    messages = read_table(spark, base, "doc_stream")
    parts = messages.randomSplit([1.0, 1.0], seed=11)
    parts[0].coalesce(1).write.parquet(source)
    model, out, checkpoint = _line_model(spark, base), work_dir(spark, "out"), work_dir(spark, "checkpoint")
    SJ.classify_messages(spark, read_stream(spark, source), model, out, checkpoint)
    parts[1].coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        SJ.classify_messages(spark, read_stream(spark, source), model, out, checkpoint)
    rows = SJ.current_rows(spark, out, "predictions")
    n_ids = messages.select("doc_id").distinct().count()
    assert rows.count() == rows.select("doc_id").distinct().count() == n_ids
    hourly = SJ.hourly_volume(rows).agg(F.sum("n_docs")).first()[0]
    in_window = rows.where(F.col("sent_at").isNotNull() & (
        F.unix_micros("first_received_at") - F.unix_micros("sent_at") <= SJ.LATE_LIMIT_US)).count()
    assert hourly == in_window
