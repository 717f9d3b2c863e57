"""Tiles compared in groups give the links of a plain comparison; vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from lexiclass.llm import embedding_dedup


@pytest.mark.parametrize("kind", ["float", "double"])
def test_many_groups_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(embedding_dedup, "TILE", 8)
    monkeypatch.setattr(embedding_dedup, "GROUP", 3)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 6))
    vectors = (centres[draw.integers(0, 40, 150)] + 0.15 * draw.normal(size=(150, 6))).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200 + i, v[:4].tolist()) for i, v in enumerate(vectors[:30])]
    expected = {}
    for i, v in rows:
        near = [j for j, w in rows if j != i and len(w) == len(v) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.95]
        expected[i] = len(near)
    found = embedding_dedup.similar_vectors(spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")).collect()
    assert {r.vec_id: r.n_links for r in found} == expected and any(expected.values())
