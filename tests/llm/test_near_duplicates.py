"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from collospark.llm import near_duplicates as near
from collospark.llm.components import components
from collospark.session import checkpoint_root
from tests.llm.texts import documents


def corpus() -> list[str | None]:
    """Made-up texts: random ones, exact copies, and many light edits of a few originals."""
    pick = random.Random(11)
    words = [f"w{n}" for n in range(400)]
    texts: list[str | None] = [None, "", "  \n", "one", "ONE ", "w1 w2"]
    for size in (40, 1, 25):
        original = pick.choices(words, k=60)
        for _ in range(size):
            edited = list(original)
            for _ in range(pick.randint(0, 5)):
                edited[pick.randrange(60)] = pick.choice(words)
            texts.append(" ".join(edited))
    texts += [" ".join(pick.choices(words, k=pick.randint(2, 80))) for _ in range(80)]
    return texts + texts[8:14]


def expected(ids: list[int | None], texts: list[str | None], width: int) -> dict:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and None not in (ids[i], ids[j]) and 100 * both >= 80 * (len(one) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = {}
    for i, doc_id in enumerate(ids):
        least = min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None)
        found[doc_id] = (len(sets[i]), least, doc_id == least)
    return found


@pytest.mark.parametrize("width, limits", [(2, {}), (1, {}), (2, {"NODE_ROWS": 15, "GROUP_ROWS": 8, "LEAF": 5, "DEPTH": 2})])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, limits):
    """Small limits send the same rows through distributed branching, blocks and pivots."""
    for name, value in limits.items():
        monkeypatch.setattr(near, name, value)
    texts = corpus()
    ids: list[int | None] = random.Random(3).sample(range(10_000), len(texts))
    ids[20] = None
    rows = near.near_duplicates(documents(spark, texts, ids), width).collect()
    assert {r.doc_id: r[1:] for r in rows if r.doc_id is not None} == {
        i: e for i, e in expected(ids, texts, width).items() if i is not None}
    assert [r[2:] for r in rows if r.doc_id is None] == [(None, True)]


def test_pairs_in_different_blocks_are_linked(spark, monkeypatch):
    """One large node of unlike pairs, most of them split over two blocks and unlike all pivots."""
    monkeypatch.setattr(near, "DEPTH", 0)
    monkeypatch.setattr(near, "NODE_ROWS", 20)
    checkpoint_root(spark)
    pick = random.Random(8)
    sketches = [pick.randbytes(2 * near.SKETCH) for _ in range(100)]
    sets = spark.createDataFrame([(i, [1], bytearray(sketches[i % 100])) for i in range(200)],
                                 "id bigint, roots array<bigint>, sketch binary")
    found = {(r.id, r.root) for r in components(near.loose_links(sets)).collect()}
    assert found == {(i + 100, i) for i in range(100)}


def test_empty_table(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
