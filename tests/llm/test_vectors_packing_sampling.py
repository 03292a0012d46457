"""Clusters of vectors, packed sequences and resampled documents against brute force."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelgraph.llm import importance_sampling, token_packing, vector_clusters

EMBEDDINGS = "vec_id bigint, embedding array<float>, vector string"     # a column that clashes with the result


def lloyd(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((squared(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c
                     for j, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("rounds", [0, 3, 9])
def test_clusters_equal_brute_force(spark, rounds):
    rng = random.Random(5)
    places = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(places)], "a") for i in range(700)]
    rows += [(1000 + i, [0.5] * 64, "b") for i in range(300)]                  # a third are one vector
    rows += [(2000, None, ""), (2001, [0.5] * 63, ""), (2002, [0.5] * 63 + [None], ""),
             (2003, [float("nan")] * 64, ""), (2004, [float("inf")] + [0.0] * 63, ""), (2005, [1e30] * 64, "")]
    df = spark.createDataFrame(rows, EMBEDDINGS).repartition(5)
    vectors = vector_clusters.whole_vectors(df)
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows[:1000]}
    assert {r.vec_id: list(r.vector) for r in vectors.collect()} == whole
    got, centroids = vector_clusters.cluster_vectors(vectors, 16, rounds)
    want, last = lloyd(whole, 16, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want
    assert centroids.tolist() == last


def test_bounds_spare_measurements_and_stay_exact():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (16, 64))
    x = (centres[rng.integers(0, 16, 5000)] + rng.integers(-20, 20, (5000, 64))).astype(np.int64)
    history = [centres]
    first = vector_clusters.Assigner(history)
    cluster, nearest, second = first.measure(x)
    measured = np.zeros(len(x), np.int64)
    anew = []
    for step in range(8):       # there and back: the moves add up to far more than the whole displacement
        history.append(centres + (40 if step % 2 == 0 else 0))
        now = vector_clusters.Assigner(history)
        anew.append(len(now.update(x, cluster, measured, nearest, second)))
        assert (cluster == now.measure(x)[0]).all()
    assert anew == [0] * 8
    history.append(centres[::-1])
    assert len(vector_clusters.Assigner(history).update(x, cluster, measured, nearest, second)) == len(x)
    assert (cluster == vector_clusters.Assigner(history).measure(x)[0]).all()


def test_large_components_and_few_vectors(spark):
    rows = [(i, [float((i + 1) * 500_000 * (-1) ** k) for k in range(64)], "") for i in range(3)]
    vectors = vector_clusters.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, x string"))
    got, centroids = vector_clusters.cluster_vectors(vectors)
    want, last = lloyd({i: [int(64 * x) for x in v] for i, v, _ in rows}, 16, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want and len(centroids) == 3
    assert vector_clusters.cluster_vectors(vectors.filter("false"))[0].collect() == []


def test_embedding_clusters_query(spark, tables):
    rows = [(i, [math.sin(i * k) for k in range(64)], "") for i in range(50)]
    out = vector_clusters.embedding_clusters(spark, tables(embeddings=(rows, EMBEDDINGS))).collect()
    own = Counter()
    for r in out:
        own[r.cluster] += r.distance
    assert len(out) == 50 and all(r.cluster_inertia == own[r.cluster] and r.inertia == sum(own.values()) for r in out)


# Text that is made up for the tests, special tokens and odd white space included.
TEXTS = [None, "", " ", "one", "It's 12 o'clock,\n\n  isn't it?  ", "a<|endoftext|> b", "x 　y \x1c!\x1c z\x85",
         "日本語の文章。とても、長い！ 中文：没有空格", "été naïve", "word " * 3000, "нет слов" * 40, "\n" * 50]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_packing.TOKENIZER))


def test_pieces_encode_like_the_whole_text(tokenizer, monkeypatch):
    monkeypatch.setattr(token_packing, "STRETCH", 7)
    monkeypatch.setattr(token_packing, "CACHED", 500)
    encoder = token_packing.Encoder(token_packing.read_tokenizer())
    rng = random.Random(4)
    parts = list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ᠎  ​  　﻿ab1!?'s,-é́。、日あア") + [
        "<|endoftext|>", "  ", " ", " ", "'ll", "'LL", "re", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(4000)] + [t or "" for t in TEXTS]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert 0 < len(encoder.older) <= 550 and len(encoder.known) <= 500


@pytest.mark.parametrize("length", [1024, 7])
def test_packed_sequences_hold_every_token_once(spark, tokenizer, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 2)], "doc_id bigint, text string, ids string")
    pieces = token_packing.pack_documents(docs.repartition(4), token_packing.read_tokenizer(), length)
    rows = pieces.collect()
    texts, stream = defaultdict(bytes), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(texts[r.doc_id]) == 4 * r.start and len(r.ids) == 4 * r.length > 0
        texts[r.doc_id] += r.ids
    for i, text in enumerate(TEXTS * 2):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(texts[i], "<u4").tolist() == want
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(want)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(stream[r.sequence_id]) == 4 * r.offset
        stream[r.sequence_id] += r.ids
    sizes = [len(stream[i]) // 4 for i in range(len(stream))]
    assert set(sizes[:-1]) <= {length} and 0 < sizes[-1] <= length
    for s in token_packing.sequences(pieces, length).collect():
        assert s.ids.startswith(stream[s.sequence_id]) and not s.ids[s.n_tokens * 4:].strip(b"\0")
        assert len(s.ids) == 4 * (s.n_tokens if s.n_tokens.bit_count() == 1 else length)
        assert sum(b.length for b in s.boundaries) == s.n_tokens
    assert token_packing.pack_documents(docs.filter("false"), token_packing.read_tokenizer()).collect() == []


def runs(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_run_crcs_equal_those_of_the_strings(longest):
    for text in [t or "" for t in TEXTS] + ["É 1st A_b" * 30, "w" * 5000 + " x"]:
        words, want = runs(text, longest)
        n, crcs = importance_sampling.run_crcs(text, longest)
        assert n == len(words) and crcs.tolist() == [zlib.crc32(w.encode()) for w in want]


@pytest.mark.parametrize("longest,min_words", [(1, 20), (2, 3)])
def test_resampling_equals_brute_force(spark, longest, min_words):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = TEXTS + [" ".join(rng.choices(vocabulary[:200], k=rng.randrange(5, 60))) for _ in range(150)]
    texts += [texts[-1]] * 60
    target = [" ".join(rng.choices(vocabulary[100:], k=30)) for _ in range(10)] + [None]
    size = importance_sampling.BUCKETS
    bucket = lambda run: zlib.crc32(run.encode()) % size
    s = Counter(bucket(f) for t in texts for f in runs(t, longest)[1])
    t = Counter(bucket(f) for x in target for f in runs(x, longest)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + size) / ((s[b] + 1) * (n_t + size))))
    want, able = {}, []
    for i, text in enumerate(texts):
        words, features = runs(text, longest)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(features), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:len(able) // 10], 1):
        want[i][3] = rank
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id bigint, text string, rank int").repartition(4)
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance_sampling.resample(docs, goal, longest, min_words=min_words).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want
    assert importance_sampling.resample(docs.filter("false"), goal).collect() == []
