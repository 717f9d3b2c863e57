"""Each operator against a brute-force version on small rows made up for the test."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from lexiclass.llm import (
    decontamination, embedding_dedup, html_text, jaccard, ngram_lm, packing, quality, repeats, token_files, toxicity,
)
from lexiclass.llm.components import components
from lexiclass.llm.encoders import encoder, load
from lexiclass.llm.elias_fano import Sequence, encode

SCHEMA = "doc_id bigint, text string, digest string, score double"
TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage, base = words(1, 80), words(2, 200)
    near = base.split()
    near[50] = "changed"
    odd = [None, "", " ", "a", "Ab\tc  d\n\n e ", "é" * 300, "x" * 700]
    return odd + [base, base, " ".join(near), words(3, 30) + " " + passage, passage + "\n" + words(4, 40), words(5, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that operators use themselves.
    return spark.createDataFrame([(i, t, "d", 0.5) for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cached_encoding_equals_the_tokenizer(name, texts):
    draw = random.Random(3)
    odd = ["".join(draw.choice("aB ,.\n'sé1²!\t ΣİA") for _ in range(draw.randint(0, 20))) for _ in range(1500)]
    both = [t or "" for t in texts] + odd + ["<|endoftext|> x", "don't we'll", "\x1cab c\x1d"]
    expected = [e.ids for e in load(tokenizer(name)).encode_batch(both, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder(tokenizer(name)).encode(both)] == expected


def test_packing_round_trip(docs, texts):
    pieces = packing.pack(docs, tokenizer(TOKENIZERS[0]), length=64).collect()
    own = encoder(tokenizer(TOKENIZERS[0])).encode([t or "" for t in texts])
    for i, ids in enumerate(own):
        parts = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist() == [*ids.tolist(), 0]
    ends = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(ends, ends[1:])) and ends[0][0] == 0


def test_sequences_are_padded(docs):
    rows = packing.sequences(packing.pack(docs, tokenizer(TOKENIZERS[0]), length=64), 64).collect()
    assert all(len(r.ids) == packing.padded(r.n_ids, 64) for r in rows)
    assert sum(r.n_ids < 64 for r in rows) <= 1


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_documents(docs, tokenizer(TOKENIZERS[1]), str(tmp_path / "ids"))
    rows = token_files.read_documents(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    own = encoder(tokenizer(TOKENIZERS[1])).encode([t or "" for t in texts])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*ids.tolist(), 2] for ids in own]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_token_file_reads_single_documents_and_finds_damage():
    out = io.BytesIO()
    rows = [(i, np.arange(i * 40_000, dtype="<u4")) for i in range(5)]
    token_files.write_file(out, rows)
    assert [ids.tolist() for _, ids in token_files.Reader(out).read([3])] == [rows[3][1].tolist()]
    data = bytearray(out.getvalue())
    data[20] ^= 255
    with pytest.raises(Exception):
        list(token_files.Reader(io.BytesIO(data)).read([0, 1, 2]))


def test_contamination_finds_windows_and_short_items(spark, docs, texts):
    items = [(1, " ".join(words(1, 80).split()[5:20]).upper().replace("É", "é")), (2, "a"), (3, None), (4, "absent words here")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    hit = {r.doc_id: (len(r.hits), r["items"]) for r in found.collect()}
    assert len(hit) == len(texts)
    assert hit[10][0] >= 15 and "1" in hit[10][1] and "1" in hit[11][1]
    assert hit[3] == (1, ["2"]) and hit[0] == (0, []) and hit[6] == (0, [])
    parts = decontamination.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), most_words=10)
    assert {r.doc_id: (len(r.hits), r["items"]) for r in parts.collect()} == hit


def test_similar_documents_against_all_pairs(docs, texts):
    sets = [frozenset(s.tolist()) for s in jaccard.shingles([(t or "").encode() for t in texts], 5)]
    near = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    links = [sum(near(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    rows = jaccard.similar_documents(docs).orderBy("doc_id").collect()
    assert [r.n_links for r in rows] == links
    assert [r.class_id for r in rows][7:10] == [7, 7, 7]


def test_repeats_against_counted_windows(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 200] for b in raw for k in range(len(b) - 199))
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, data in enumerate(raw):
        cut = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if seen[data[k : k + 200]] > 1:
                cut[k : k + 200] = True
        kept = np.frombuffer(data, np.uint8)[~cut].tobytes()
        assert hashlib.sha256(rows[i].kept).digest() == hashlib.sha256(kept).digest()
        assert rows[i].n_spans == np.count_nonzero(np.diff(np.concatenate([[0], cut.astype(int)])) == 1)


def test_text_around_a_common_passage_stays_when_its_group_is_split(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TILE", 4)
    common = words(1, 60)[:120]
    rows = [(i, words(10 + i, 80) + common + words(100 + i, 80)) for i in range(12)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(rows)


def test_maximal_repeats_leave_out_those_that_extend_to_the_left():
    rows = lambda before: [(b"abcd", before[0], 1), (b"abce", before[1], 2), (b"abxx", before[2], 3)]
    assert sorted(repeats.maximal_repeats(rows([1, 2, 3]), 10)) == [(12, [1, 2, 3]), (13, [1, 2])]
    assert list(repeats.maximal_repeats(rows([1, 1, 3]), 10)) == [(12, [1, 2, 3])]


def test_elias_fano_finds_members_only():
    draw = np.random.default_rng(1)
    for top in (50, 10**6, 2**62):
        values = np.unique(np.concatenate([draw.integers(0, top, 400), np.arange(20)])).astype(np.uint64)
        asked = np.concatenate([values, draw.integers(0, top, 400).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert Sequence(encode(values)).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_language_model_base_and_gain(spark, docs, texts):
    model = ngram_lm.train(docs)
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    count = Counter(w for t in split for w in t)
    total = sum(count.values())
    rows = ngram_lm.score(docs, model).orderBy("doc_id").collect()
    for row, text in zip(rows, split):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in text)
        assert (row.n_tokens, row.n_known) == (len(text), len(text)) and row.base_score == pytest.approx(base)
    assert rows[7].score > rows[7].base_score


def test_language_model_shares_of_each_context_sum_to_one(spark):
    # One word with 150,000 followers, each of which has a single follower.
    text = " ".join(f"the w{i}" for i in range(150_000))
    model = ngram_lm.train(spark.createDataFrame([(1, text)], "doc_id bigint, text string"))
    shares = [ngram_lm.SHARES[ngram_lm.open_arrays(path)["pair_share"]].sum() for path in model.shards.values()]
    # The end precedes the first word, so every word is a context but what follows the last is the end.
    assert sum(shares) == pytest.approx(model.size, abs=0.01)


def test_embeddings_against_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 24))
    rows = [*base, *(base[:20] + 0.05 * draw.standard_normal((20, 24))), *base[:3]]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(100 + i, v) for i, v in enumerate(odd)]
    x = embedding_dedup.unit(np.array(rows).astype(np.float32).astype(float))
    found = embedding_dedup.similar_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>")).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [*((x @ x.T >= 0.95).sum(axis=1) - 1).tolist(), 0, 0, 0, 0]


@pytest.mark.parametrize("sample", [20_000, 1])
def test_embeddings_of_every_length_are_compared(spark, sample):
    draw = np.random.default_rng(5)
    vectors = [v + 0.01 * draw.standard_normal(n) for n in (24, 24, 8, 3) for v in [draw.standard_normal(n)] for _ in range(2)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = embedding_dedup.similar_vectors(table, sample=sample).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(1, i - i % 2) for i in range(8)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 80)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 50 for i in range(50, 80)}


def test_toxicity_learns_words_from_document_labels():
    # Made-up documents; "zork" stands for an insult.
    rude = [words(i, 30) + ". " + "you zork. " + words(i + 999, 30) for i in range(60)]
    plain = [words(i + 5000, 30) + ". " + words(i + 7000, 30) for i in range(60)]
    model = toxicity.fit(rude[:40] + plain[:40], [1] * 40 + [0] * 40)
    assert all(model.document(t)[0] >= 0.5 for t in rude[40:]) and all(model.document(t)[0] < 0.5 for t in plain[40:])
    assert model.document(rude[41])[1] == 1
    assert [s for s, _ in toxicity.offending_sentences(rude[41], model, least=0.3)] == ["you zork"]
    assert model.document("") == (0.0, -1)


def test_length_alone_makes_no_document_toxic():
    # Made-up documents; "zork" stands for an insult.
    rude, plain = ([words(i, 30) + end for i in range(start, start + 40)] for start, end in ((0, ". you zork."), (5000, ".")))
    model = toxicity.fit(rude + plain, [1] * 40 + [0] * 40)
    assert model.document("plain talk. " * 20_000)[0] < 0.01
    assert model.document("plain talk. " * 20_000 + "you zork.")[0] >= 0.5


def test_quality_learns_from_statistics():
    good, bad = [words(i, 60).encode() for i in range(80)], [words(i, 60).upper().encode() for i in range(80)]
    x = np.array([quality.describe(t) for t in good + bad])
    y = np.repeat([1.0, 0.0], 80)
    found = quality.fit(x[::2], y[::2]).probability(x[1::2])
    assert ((found >= 0.5) == y[1::2]).all()
    assert quality.describe(b"") == (0.0,) * len(quality.FEATURES)


def test_long_words_are_counted_over_the_whole_text():
    assert quality.describe(b"short extraordinarily " * 1000)[quality.FEATURES.index("long_words")] == 0.5


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # Made-up pages.
    page = lambda i: (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>{words(i, 1)}</a></ul></nav>"
        f"<article><h1>{words(i, 4)}</h1><p><b>{words(i + 1, 30)} &amp;&lt;</b><p>{words(i + 2, 20)}.</article><footer>&copy; {words(i, 5)}</footer>"
    )
    pages = spark.createDataFrame([(i, "u", page(i)) for i in range(80)] + [(90, "u", None), (91, "u", "<p")], "page_id bigint, url string, html string")
    rows = pages.select("page_id", html_text.main_text(pages, html_text.train(pages)).alias("text")).collect()
    text = {r.page_id: r.text for r in rows}
    assert text[5] == f"{words(5, 4)}\n{words(6, 30)} &<\n{words(7, 20)}."
    assert text[90] == ""


def test_page_text_keeps_formulas_and_what_follows_closed_drawings():
    # A made-up page.
    page = (
        '<p>one <svg class="a>b" width="1"/> two <svg><text>drawn</text></svg>three</p>'
        "<p>so <math><mi>a</mi><mspace/><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></math> holds <math/> here</p><p>end</p>"
    )
    assert [b.text for b in html_text.blocks(page)] == ["one two three", "so a=b2 holds here", "end"]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert jaccard.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack(none, tokenizer(TOKENIZERS[0])).count() == 0
    assert ngram_lm.score(none, ngram_lm.train(none)).count() == 0
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("name", TOKENIZERS)
def test_letters_that_are_composed_of_two(name):
    # Normalising splits these Hindi letters into a letter and a mark.
    texts = ["क़लम ड़", "aक़b é x", "Σक़", "plain क़"]
    assert [ids.tolist() for ids in encoder(tokenizer(name)).encode(texts)] == [
        e.ids for e in load(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("page, expected", [
    ('<p>One.</p><svg-icon name="x"></svg-icon><p>Two.</p><p>Three.</p>', ["One.", "Two.", "Three."]),
    ("<div><select><option>gone</div><p>After</p><textarea>rest", ["After"]),
    ('<p>a <svg width="1"/> b</p><script>if (a<b) "</p>"</script><p>c</p>', ["a b", "c"]),
    ("<object-card>in</object-card><STYLE>p {}</STYLE >z", ["in", "z"]),
])
def test_hidden_tags_hide_no_more_than_their_own_text(page, expected):
    assert [block.text for block in html_text.blocks(page)] == expected


@pytest.mark.parametrize("case", ["both low", "both high", "unlike"])
def test_quality_learns_interactions(case):
    x = np.random.default_rng(1).random((4000, 3))
    low = x[:, :2] < 0.5
    y = {"both low": low.all(1), "both high": (~low).all(1), "unlike": low[:, 0] != low[:, 1]}[case].astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert len(np.unique(model.pairs[0, 1].round(3), axis=0)) > 1
