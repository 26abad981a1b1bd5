"""Fingerprints, near duplicates, models, packing and archives on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.llm import quality, toxicity
from quantlake.llm.components import components
from quantlake.llm.fingerprints import fingerprint, likeness
from quantlake.llm.near_dedup import near_duplicates
from quantlake.llm.packing import best_fit, pack, sequences
from quantlake.llm.warc import read_archives, write_archives
from quantlake.llm.tables import new_folder

WORDS = [f"w{i}" for i in range(400)]


def roots(ids, links):
    parent = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    out = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert out == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


@pytest.mark.parametrize("first_id", [0, 2**60 + 1])
def test_near_duplicates_equal_brute_force(spark, first_id):
    rng = random.Random(5)
    base = [[rng.choice(WORDS) for _ in range(120)] for _ in range(4)]
    texts = [" ".join(w if rng.random() > rate else rng.choice(WORDS) for w in rng.choice(base)) for rate in (0.0, 0.01, 0.03, 0.06, 0.1) for _ in range(24)]
    texts += [None, "", "  ", "one", "ONE", "one two", texts[0]]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(range(len(texts)), links)
    out = near_duplicates(spark.createDataFrame(list(enumerate(texts, first_id)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id - first_id: (r.n_shingles, r.component_id - first_id) for r in out} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(set(expected.values())) > 20 and near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(40):
        a = [rng.choice(WORDS) for _ in range(300)]
        rows.append((" ".join(a), " ".join(a[:200] + [rng.choice(WORDS) for _ in range(100)]), "unlike"))
    rows += [(None, "", "short"), ("one", "one", None)]
    pairs = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
    out = pairs.select(likeness("a", "b").alias("ab"), likeness("a", "a").alias("aa"), likeness("a", "c").alias("ac")).collect()
    assert abs(np.mean([r.ab for r in out[:40]]) - 0.49) < 0.02 and all(r.aa == 1 for r in out)
    assert [r.ab for r in out[40:]] == [1, 1] and [r.ac for r in out[40:]] == [0, 0] and max(r.ac for r in out) < 0.15


def test_models_learn_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        words = [rng.choice(WORDS) for _ in range(40)] + ["nasty"] * bad
        rng.shuffle(words)
        rows.append((i, ("!! " if i % 3 else " ").join(words), int(bad), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    held = docs.filter("doc_id >= 400").unionByName(docs.limit(1).withColumn("text", F.lit(None)))
    for module, score, label in ((toxicity, toxicity.toxicity, "toxic"), (quality, quality.quality, "quality")):
        model = module.train(docs.select("doc_id", "text"), docs.filter("doc_id < 400").select("doc_id", label))
        out = held.select("text", label, score("text", model).alias("score")).collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in out if r.text]) > 0.97 and all(0 <= r.score <= 1 for r in out)
        blank = module.train(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", label))
        assert held.select(score("text", blank).alias("s")).agg(F.count("s")).first()[0] == 201


def test_packing_places_every_token_once(spark):
    assert best_fit([600, 400, 500], (512, 1024)) == [(0, 0, 1024), (0, 600, 1024), (1, 0, 512)]
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 1, 7, 300, 511, 900, 5000])) for i in range(300)] + [(None, 40), (3, None), (5, 9), (5, 9)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, n_tokens int"), (512, 1024), group_pieces=100)
    for s in sequences(placed).collect():
        ends = 0
        for p in s.pieces:
            assert p.position == ends
            ends += p.length
        assert ends == s.n_tokens <= s.capacity and s.capacity == min(c for c in (512, 1024) if c >= ends)
    assert placed.agg(F.sum("length")).first()[0] == sum(n or 0 for _, n in rows)


def test_packing_chooses_among_lengths():
    rng = random.Random(4)
    lengths = [min(4096, int(rng.lognormvariate(6, 1))) + 1 for _ in range(5000)]
    lengths = [min(n, 4096) for n in lengths]

    def outcome(capacities):
        sequences = {s: size for s, _, size in best_fit(lengths, capacities)}
        return Counter(sequences.values()), sum(sequences.values()) - sum(lengths), sum(size * size for size in sequences.values())

    sizes, padding, attention = outcome((512, 1024, 2048, 4096))
    single, single_padding, single_attention = outcome((4096,))
    assert min(sizes[size] for size in (512, 1024, 2048, 4096)) > 50
    assert padding <= single_padding and attention < 0.6 * single_attention


@pytest.mark.parametrize("copies", [0, 30])
def test_archives_round_trip(spark, copies):
    page = "<p>" + "é\0\r\n\r\n page " * 200
    rows = [(i, f"http://x.example/ {i}\n", page) for i in range(copies)] + [(90, None, None), (91, "", "small"), (92, "u", "small"), (93, "u", page + "x")]
    folder = new_folder(spark, "t-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    out = {int(r.id.split(":")[-1]): r for r in read_archives(spark, folder).collect()}
    assert len(out) == len(rows)
    for i, _, html in rows:
        revisit = i < copies - 1
        assert out[i].payload == (None if revisit else (html or "").encode()) and out[i].payload_bytes == len((html or "").encode())
        assert out[i].refers_to == (f"urn:page:{copies - 1}" if revisit else None)
