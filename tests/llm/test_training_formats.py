"""Token files, fill-in-the-middle examples and centroid clusters against plain versions on small rows.

All texts and vectors here are made up for the tests.
"""

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from probelake.llm import centroid_clusters, fill_in_middle, token_files


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_leaves_texts_whole_for_other_tokenizers():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, own = token_files.Encoder(file), Tokenizer.from_file(file)
    assert not encoder.by_word
    assert np.frombuffer(encoder.encode(["It's  fine. "])[0], "<u4").tolist() == own.encode("It's  fine. ", add_special_tokens=False).ids


def test_encoder_forgets_words_without_changing_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 10)
    encoder = token_files.Encoder(vocabulary())
    assert encoder.encode(["some words here"]) == encoder.encode(["some words here"])


@pytest.mark.parametrize("bits", [False, True])
def test_token_file_reads_any_range(bits):
    draw = np.random.default_rng(1)
    documents = [draw.integers(0, 2 ** 32, size, dtype=np.uint32) for size in (0, 1, 7, 8, 100, 3, 0, 64, 41)]
    out = io.BytesIO()
    writer = token_files.TokenWriter(out, chunk=16, bits=bits)
    for number, ids in enumerate(documents):
        writer.add(number or None, ids.tobytes())
    writer.close()
    file, ids = token_files.TokenFile(pa.BufferReader(out.getvalue())), np.concatenate(documents)
    assert file.documents.to_pydict() == {"doc_id": [None, *range(1, 9)], "count": [len(d) for d in documents]}
    for start, stop in [(0, len(ids)), (0, 0), (15, 17), (16, 32), (200, 10 ** 6), (223, 224), *draw.integers(0, 224, (50, 2)).tolist()]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_unit_index_finds_every_cut():
    draw = random.Random(2)
    for size in (0, 1, 7, 8, 9, 64, 65, 1000):
        lengths = [draw.randrange(1, 50) for _ in range(size)]
        index = fill_in_middle.UnitIndex(lengths)
        assert [index.offset(rank) for rank in range(size + 1)] == [sum(lengths[:rank]) for rank in range(size + 1)]


@pytest.mark.parametrize("count", [1, 5, 8, 100])
def test_tree_finds_the_nearest_centroid_with_ties(count):
    draw = np.random.default_rng(count)
    centroids = draw.integers(-3, 4, (count, 3))
    vectors = draw.integers(-4, 5, (5000, 3))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = centroid_clusters.VantageTree(centroids).nearest(vectors)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows, count, rounds, scale):
    points = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows]
    key = lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1])
    centroids = [v for _, v in sorted(points, key=key)[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in points), centroids


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=6) + i % 5).astype("f4").tolist()) for i in range(300)]
    rows += rows[:20] + [(300 + i, rows[0][1]) for i in range(50)]
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumns(
        {name: F.lit("x") for name in ("cluster", "point", "number", "distance")})
    expected, centroids = plain_clusters(rows, 7, 4, 64)
    found = centroid_clusters.clusters(vectors, count=7, rounds=4, components=6, scale=64).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for row in found:
        assert row.centroid == centroids[row.cluster]
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.inertia == sum(d for _, _, d in expected)


def test_clusters_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 1.0])], "vec_id bigint, embedding array<double>")
    assert {r.distance for r in centroid_clusters.clusters(vectors, components=2).collect()} == {0}
    assert centroid_clusters.clusters(vectors.where("vec_id = 7"), components=2).count() == 0
