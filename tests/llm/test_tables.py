"""Operators on whole tables: brute-force comparisons, and odd rows for all of them."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import corpus_pipeline
from tabrisk.llm import components, fingerprints, near_duplicates, nearest, private_data, url_filter


def classes(nodes, edges) -> dict:
    """The smallest member of each node's component."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n] = parent[parent[n]]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(400, 400), (None, 5), (500, 501), (501, 500)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = classes({x for e in edges for x in e if x not in (None, 400)}, [e for e in edges if None not in e and 400 not in e])
    assert got == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def similar_classes(texts: dict[int, str | None]) -> dict[int, int]:
    runs = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        runs[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {text or ""}
    holders = defaultdict(list)
    for i, found in runs.items():
        for run in found:
            holders[run].append(i)
    edges = []
    for i, found in runs.items():
        for j, n in Counter(j for run in found for j in holders[run] if j < i).items():
            if n >= 0.8 * (len(found) + len(runs[j]) - n):
                edges.append((i, j))
    return classes(texts, edges)


def test_near_duplicates_equal_brute_force(spark, medium_folder):
    texts = dict(spark.read.parquet(os.path.join(medium_folder, "documents.parquet")).select("doc_id", "text").collect())
    got = near_duplicates.near_duplicates(spark, medium_folder).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == similar_classes(texts)


def test_a_large_group_of_near_copies_loses_no_link(spark, monkeypatch):
    """Copies that each differ from the next a little, so that the first and the last are not alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[i * 4 : i * 4 + 100]) for i in range(70)}
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == similar_classes(texts)


def test_near_copies_that_repeat_a_passage_are_found(spark):
    """The second text of each pair lacks the first one's end and repeats a passage fifty times."""
    texts = {}
    for pair in range(60):
        words = [f"p{pair}w{i}" for i in range(104)]
        texts |= {2 * pair: " ".join(words), 2 * pair + 1: " ".join(words[:94] + words[10:34] * 50)}
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == similar_classes(texts) == {i: i - i % 2 for i in texts}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(3, text, 1), (3, text, 1), (2, text.upper(), 2), (7, "another text altogether", 3), (None, text, 4), (8, None, 5), (9, "", 6)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()
    assert sorted(r["doc_id"] for r in kept) == [2, 7, 8]


def best_matches(vectors: dict[int, list], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("shard", [40, 1 << 16])
def test_top_products_equal_brute_force(spark, shard, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", shard)
    monkeypatch.setattr(nearest, "BLOCK", 15)
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-3, 4, 4).tolist() for i in range(600)} | {i: [1, 2] for i in range(600, 604)} | {700: [2**27] * 4}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(5)
    queries = [*range(0, 600, 13), 601, 700]
    got = nearest.top_inner_products(table, table.filter(F.col("vec_id").isin(queries)))
    assert sorted(map(tuple, got.collect())) == best_matches(vectors, queries, 10)


def test_repeated_vectors_take_no_place_of_others():
    """The same rows come in two trees of one task."""
    draw = np.random.default_rng(4)
    vectors = {i: draw.integers(-30, 31, 4).tolist() for i in range(100)}
    tree, best = nearest.BallTree(np.arange(100), np.array(list(vectors.values()))), []
    for _ in range(2):
        tree.search(0, np.array(vectors[0]), best, -np.inf, 10)
    assert [(-i, s) for s, i in sorted(best, reverse=True)] == [(i, s) for _, _, i, s in best_matches(vectors, [0], 10)]


def test_vectors_with_odd_components_take_no_part(spark):
    rows = [(0, [0.5, -0.0001]), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("inf"), 0.0]), (4, None), (5, []), (None, [1.0, 1.0])]
    found = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["vector"] for r in found} == {0: [512, -1], 5: []}


def test_large_components_take_part(spark):
    """Scores near the largest long are exact, and one beyond it is an error."""
    floats = {i: [300_000.0 + i / 1024, -1.0] for i in range(12)} | {12: [2.0**24, 0.5]}
    table = nearest.whole_vectors(spark.createDataFrame(list(floats.items()), "vec_id long, embedding array<double>"))
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in floats.items()}
    assert {r["vec_id"]: r["vector"] for r in table.collect()} == vectors
    found = nearest.top_inner_products(table, table.filter("vec_id = 3"), 12)
    assert sorted(map(tuple, found.collect())) == best_matches(vectors, [3], 12)
    beyond = table.withColumn("vector", F.transform("vector", lambda x: x * 32))
    with pytest.raises(PythonException, match="too large"):
        nearest.top_inner_products(beyond, beyond.filter("vec_id = 3"), 12)


PAGES = [
    (1, "http://A.example.com/en/1?x#y", "block"),
    (2, "https://www.example.com/en/1", "allow"),
    (3, "http://b.net/es/", "block"),
    (4, "http://b.net/de/", "allow"),
    (5, "ftp://example.com", "allow"),
    (6, None, "allow"),
    (7, "no address", "allow"),
    (8, "http://x.org/moved", "block"),  # links to page 3
    (9, "http://m.x.org/moved", "block"),  # a mirror of page 8
    (10, "http://y.org/1", "allow"),  # linked with an allowed and a blocked page
    (11, "http://notexample.com/en/", "allow"),
]
LINKS = {8: '<LINK href="//b.net/es/" rel=canonical>', 10: '<link rel="canonical" href="http://b.net/fr/2"><meta http-equiv="refresh" content="0; url=http://www.example.com/en/2">'}


def test_pages_follow_rules_and_then_aliases(spark):
    rows = [(i, url, LINKS.get(i), "old") for i, url, _ in PAGES]
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    found = {r["page_id"]: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string, rule string"), rules).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {i: verdict for i, _, verdict in PAGES}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"]) == ("a.example.com", "/en/1", "example.com/en/")
    assert (found[5]["host"], found[5]["path"], found[5]["rule"]) == ("example.com", "", None)
    assert (found[6]["host"], found[7]["path"], found[8]["rule"]) == ("", "", None)


ODD = [(1, None, "en", None, None), (2, "", None, "s", 0), (3, "Some words here, a@b.example and more.", "en", "s", 38), (3, "Some words here, a@b.example and more.", "en", "s", 38), (4, "ein sehr langer text " * 30_000, "de", "s", 1), (5, " \n\t ", "de", None, 4), (None, "x", "en", "s", 1)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_hand_on_documents(spark, small_folder):
    docs = before = spark.createDataFrame(ODD, DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = components.written(stage(spark, docs, small_folder), "stage")
        assert docs.dtypes == before.dtypes, name
    texts = [r["text"] for r in docs.collect()]
    assert "Some words here, [email] and more." in texts and None not in texts
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_folder).filter("n_tokens > 0").count() == len(texts)
