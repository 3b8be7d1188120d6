"""Quality rules, line removal, benchmark search and components against brute force."""

import random
import re
from collections import Counter

import pytest

from collospark.llm import components as graph
from collospark.llm import decontamination, line_dedup, quality_rules
from tests.llm.texts import ODD, documents, random_texts

TEXTS = ODD + random_texts(80) + ["one two three four " * 30, "same line here\n" * 4 + "end"]


def expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_base_rules(spark):
    docs = documents(spark, TEXTS)
    rows = quality_rules.rate_documents(docs, docs.columns).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        counts = expected_counts(row.row.text)
        assert tuple(row[c] for c in quality_rules.COUNTS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_unusual_documents_of_a_source_are_rejected(spark):
    clean = [t for t in random_texts(700, seed=8) if len(t.split()) >= 50]
    noisy = " ".join(f"{w}### $$$" for w in clean[0].split())
    rows = quality_rules.rate_documents(documents(spark, [*clean, noisy]), ["doc_id"]).collect()
    verdicts = {r.row.doc_id: r.kept for r in rows}
    assert not verdicts.pop(len(clean))
    assert sum(verdicts.values()) >= 0.98 * len(clean)


def test_filters_accept_empty_tables(spark):
    empty = documents(spark, [])
    assert quality_rules.rate_documents(empty, ["doc_id"]).count() == 0
    assert line_dedup.drop_shared_lines(empty, ["doc_id"]).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_items(empty, items).count() == 0


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("fanout", [2, 3])
def test_shared_lines_stay_in_the_first_document(spark, monkeypatch, fanout):
    monkeypatch.setattr(line_dedup, "FANOUT", fanout)
    pick = random.Random(6)
    pool = ["Common footer line", " common FOOTER line\t", "ÀÉ accented lines", "àé accented lines", "short", "",
            *(f"line number {n}" for n in range(40))]
    texts = [None, "", *("\n".join(pick.choices(pool, k=pick.randint(1, 12))) for _ in range(60))]
    ids = [None, *pick.sample(range(1000), len(texts) - 1)]
    owner: dict[str, int] = {}
    for i, text in sorted((i, t or "") for i, t in zip(ids, texts) if i is not None):
        for line in text.split("\n"):
            owner.setdefault(line_key(line), i)
    rows = line_dedup.drop_shared_lines(documents(spark, texts, ids), ["doc_id", "text"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = (row.row.text or "").split("\n")
        stay = [x for x in lines if row.row.doc_id is None or len(line_key(x)) < 10 or owner[line_key(x)] == row.row.doc_id]
        assert (row.kept_text, row.n_lines, row.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def windows(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_contained_items_are_found(spark):
    pick = random.Random(7)
    words = [f"w{n}" for n in range(500)]
    items = [" ".join(pick.choices(words, k=n)) for n in (3, 5, 6, 12, 25, 33, 60)] + [None, ""]
    docs = [" ".join(pick.choices(words, k=400)) for _ in range(30)]
    for n, item in enumerate(items[:7]):
        changed = item.split()
        changed[pick.randrange(len(changed))] = "other"
        docs += [f"{docs[n]} {item.upper()}. {docs[n + 1]}", f"{docs[n]} {' '.join(changed)} end"]
    docs += [None, "", "w1 w2"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.n_windows, r.n_found)
             for r in decontamination.find_items(documents(spark, docs), table).collect()}
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            both, own = len(windows(doc) & windows(item)), len(windows(item))
            if own and both >= 0.8 * own:
                expected[d, i] = (own, both)
    assert found == expected and len(expected) >= 8


def test_components_reach_the_smallest_node(spark):
    pick = random.Random(9)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(n, n + 1) for n in range(1000, 1060)]
    edges += [(5, 5), (None, 3)]
    parent: dict[int, int] = {}

    def root(n: int) -> int:
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.id: r.root for r in graph.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {n: root(n) for n in parent if root(n) != n}
