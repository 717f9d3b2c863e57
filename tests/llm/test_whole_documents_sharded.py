"""The sharding query deals out whole documents; the rows are made up for the test."""

from __future__ import annotations

import zlib

from lexiclass.llm import queries, sharding


def test_texts_travel_to_their_shards(spark, tmp_path, monkeypatch):
    texts = {1: "one", 2: None, 3: "drei ü", 4: ""}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    given, shard = [], sharding.shuffled_shards
    monkeypatch.setattr(sharding, "shuffled_shards", lambda docs, *args: given.append(docs.columns) or shard(docs, *args))
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.sharded_documents(spark, str(tmp_path)).collect()}
    assert given == [["doc_id", "text"]]
    assert found == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
