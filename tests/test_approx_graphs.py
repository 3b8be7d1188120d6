"""Approximate profiles and word networks checked against brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from collospark import queries
from collospark.operators.graphs import collocation_centrality, collocation_clusters
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_distinct_words_within_five_percent(spark, scale):
    approx = {r["decade"]: r["approx_words"]
              for r in queries.approx_distinct_words_per_decade(spark, data_dir(scale)).collect()}
    exact = {}
    for r in queries.unigram_counts(spark, data_dir(scale)).groupBy("decade").count().collect():
        exact[r["decade"]] = r["count"]
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n, (d, approx[d], n)


def test_score_quantiles_meet_rank_bounds(spark, scale):
    scores = defaultdict(list)
    for r in queries.score_pairs(spark, data_dir(scale)).collect():
        scores[r["decade"]].append(r["llr"])
    rows = queries.approx_llr_quantiles(spark, data_dir(scale)).collect()
    assert {(r["decade"], r["q"]) for r in rows} == {(d, q) for d in scores for q in (0.5, 0.9, 0.99, 0.999)}
    for r in rows:
        values = np.array(scores[r["decade"]])
        below = float((values < r["llr"]).mean())
        at_most = float((values <= r["llr"]).mean())
        assert below <= r["q"] + 0.01 and at_most >= r["q"] - 0.01, (r, below, at_most)


def test_frequent_pairs_cover_exactly_the_heavy_pairs(spark, scale):
    pairs = queries.bigram_counts(spark, data_dir(scale)).collect()
    totals = defaultdict(int)
    for r in pairs:
        if r["c12"] > 0:
            totals[r["decade"]] += r["c12"]
    must = {(r["decade"], r["w1"], r["w2"]) for r in pairs if r["c12"] >= 0.001 * totals[r["decade"]]}
    may = {(r["decade"], r["w1"], r["w2"]) for r in pairs if r["c12"] >= 0.0008 * totals[r["decade"]]}
    exact = {(r["decade"], r["w1"], r["w2"]): r["c12"] for r in pairs}
    got = {(r["decade"], r["w1"], r["w2"]): r["est_c12"]
           for r in queries.approx_frequent_pairs(spark, data_dir(scale)).collect()}
    assert must <= set(got) <= may
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0002 * totals[key[0]]


def _components(edges):
    adjacent = defaultdict(set)
    for a, b in edges:
        adjacent[a].add(b)
        adjacent[b].add(a)
    out = {}
    for start in adjacent:
        if start in out:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in adjacent[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        root = min(seen)
        for w in seen:
            out[w] = (root, len(seen))
    return out


def test_clusters_match_graph_search(spark):
    top = queries.extract_collocations(spark, data_dir("sf0.01"))
    edges = defaultdict(list)
    for r in top.collect():
        edges[r["decade"]].append((r["w1"], r["w2"]))
    got = {(r["decade"], r["word"]): (r["component"], r["size"]) for r in collocation_clusters(top).collect()}
    want = {(d, w): v for d, es in edges.items() for w, v in _components(es).items()}
    assert got == want


def test_clusters_with_made_up_edges(spark):
    rows = [(1, 1, "b", "a", 1.0), (1, 2, "c", "b", 1.0), (1, 3, "x", "x", 2.0), (2, 1, "b", "a", 1.0)]
    top = spark.createDataFrame(rows, "decade int, rank int, w1 string, w2 string, llr double")
    got = sorted(tuple(r) for r in collocation_clusters(top).collect())
    assert got == [(1, "a", "a", 3), (1, "b", "a", 3), (1, "c", "a", 3), (1, "x", "x", 1),
                   (2, "a", "a", 2), (2, "b", "a", 2)]


def _power_iteration(edges, damping=0.85, rounds=500):
    words = sorted({w for a, b, _ in edges for w in (a, b)})
    n = len(words)
    idx = {w: i for i, w in enumerate(words)}
    out_weight = defaultdict(float)
    for a, _, w in edges:
        out_weight[a] += w
    s = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nxt = np.full(n, (1 - damping) / n)
        dangling = sum(s[idx[u]] for u in words if out_weight[u] <= 0)
        nxt += damping * dangling / n
        for a, b, w in edges:
            if out_weight[a] > 0:
                nxt[idx[b]] += damping * s[idx[a]] * w / out_weight[a]
        s = nxt
    return dict(zip(words, s))


def test_centrality_matches_power_iteration(spark):
    top = queries.extract_collocations(spark, data_dir("sf0.01"))
    edges = defaultdict(list)
    for r in top.collect():
        edges[r["decade"]].append((r["w1"], r["w2"], r["llr"]))
    got = defaultdict(dict)
    for r in collocation_centrality(top).collect():
        got[r["decade"]][r["word"]] = r["score"]
    for d, es in edges.items():
        want = _power_iteration(es)
        assert got[d].keys() == want.keys()
        assert abs(sum(got[d].values()) - 1.0) < 1e-9
        for w, v in want.items():
            assert abs(got[d][w] - v) < 1e-8, (d, w)
