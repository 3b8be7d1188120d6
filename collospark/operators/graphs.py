"""Word networks of each decade's top collocations.

A decade's network has at most k edges (its top-k pairs) and 2k nodes, a
size fixed by k and not by the corpus, so each decade's graph is solved in
one ``applyInPandas`` group with numpy.  Spark still spreads the decades over
tasks and never sees more than k rows in a group.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to the Python workers by value, so executors
# need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85

CLUSTER_SCHEMA = "decade int, word string, component string, size bigint"
CENTRALITY_SCHEMA = "decade int, word string, score double"


def _components(edges: pd.DataFrame) -> pd.DataFrame:
    """Connected components of one decade's undirected graph (union-find)."""
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in zip(edges["w1"], edges["w2"]):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            # Keep the smaller word (by code point) as the root.
            lo, hi = (ra, rb) if ra < rb else (rb, ra)
            parent[hi] = lo
    words = sorted(parent)
    roots = [find(w) for w in words]
    out = pd.DataFrame({"word": words, "component": roots})
    out["size"] = out.groupby("component")["word"].transform("size").astype("int64")
    out.insert(0, "decade", int(edges["decade"].iloc[0]))
    return out


def collocation_clusters(top: DataFrame) -> DataFrame:
    """(decade, word, component, size): each word of a decade's top pairs and its component.

    ``component`` is the smallest word of the component by code point order
    (Python's string order is code point order, as Spark's is).
    """
    return top.select("decade", "w1", "w2").groupBy("decade").applyInPandas(_components, CLUSTER_SCHEMA)


def _pagerank(edges: pd.DataFrame) -> pd.DataFrame:
    """Weighted PageRank of one decade, solved exactly as a linear system.

    s = (1 - d)/N + d * (M s + (sum of s over nodes without out-weight)/N),
    where M moves a node's score along its out-edges in proportion to llr.
    """
    words = sorted(set(edges["w1"]) | set(edges["w2"]))
    index = {w: i for i, w in enumerate(words)}
    n = len(words)
    weights = np.zeros((n, n))
    for a, b, w in zip(edges["w1"], edges["w2"], edges["llr"]):
        weights[index[b], index[a]] += float(w)
    out_weight = weights.sum(axis=0)
    moves = np.zeros((n, n))
    has_out = out_weight > 0
    moves[:, has_out] = weights[:, has_out] / out_weight[has_out]
    moves[:, ~has_out] = 1.0 / n
    system = np.eye(n) - DAMPING * moves
    score = np.linalg.solve(system, np.full(n, (1.0 - DAMPING) / n))
    return pd.DataFrame({"decade": int(edges["decade"].iloc[0]), "word": words, "score": score})


def collocation_centrality(top: DataFrame) -> DataFrame:
    """(decade, word, score): weighted PageRank over the directed top-pair network, w1 -> w2."""
    return (top.select("decade", "w1", "w2", "llr").groupBy("decade")
            .applyInPandas(_pagerank, CENTRALITY_SCHEMA))
