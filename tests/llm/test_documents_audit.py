"""Source comparison, document proofs and the quality classifier against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from collospark.llm import divergence_audit, merkle_manifest, pu_quality
from tests.llm.texts import ODD, random_texts

UPPER, LOWER = divergence_audit.UPPER, divergence_audit.LOWER
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, value string, term string"


def _table(spark, rows):
    """Documents with extra columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", "y") for r in rows], SCHEMA)


def _rows():
    pick = random.Random(3)
    texts = ODD + random_texts(150) + ["One text that two sources repeat"] * 12
    return [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "b", "ü", None])) for i, t in enumerate(texts)]


# ---- source comparison --------------------------------------------------------

def _audit(rows, min_documents):
    """Every source compared term by term."""
    counts, df = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER))))
        counts[lang or ""][source or ""].update(found)
        df[lang or ""].update(found.keys())
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in df[lang].items() if n >= min_documents]
        shares = {}
        for name, c in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            size = sum(c[t] for t in kept) + 2 * len(kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 2) // size for t in kept}
        for s, own in sources.items():
            def apart(t, other):
                p, q = shares[s][t], shares[other][t]
                return (p - q) ** 2 // (p + q)
            parts = {"pair": [(sum(apart(t, o) for t in kept), o) for o in sources if o != s],
                     "term": [(apart(t, None), t) for t in kept if own[t] and shares[s][t] > shares[None][t]]}
            for part, found in parts.items():
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:10 if part == "term" else None]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("min_documents", [3, 10_000])
def test_sources_compare_as_term_by_term(spark, min_documents):
    rows = _rows() + [(999, "...", "xx", "without terms"), (998, None, "xx", "b")]
    got = divergence_audit.audit_sources(_table(spark, rows), min_documents)
    assert sorted(map(tuple, got.collect())) == sorted(_audit(rows, min_documents))


def test_no_documents_no_comparison(spark):
    assert divergence_audit.audit_sources(_table(spark, [])).count() == 0


# ---- document proofs ----------------------------------------------------------

def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _proofs(rows, change):
    def leaf(doc_id, text, lang, source):
        values = (doc_id, source, lang, None if text is None else len(text), text)
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(*r))):
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _levels([leaf(*r) for r in sources[name]]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    out = []
    for number, name in enumerate(names):
        for place, row in enumerate(sources[name]):
            folded, siblings = leaf(row[0], change(row[1]), *row[2:]), ""
            if change(row[1]) != row[1] and row[1] is not None:
                folded = _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                                 for v in (row[0], row[3], row[2], len(row[1]), change(row[1]))))
            for levels, at in ((trees[name], place), (top, number)):
                for nodes in levels[:-1]:
                    first = at - at % 16
                    before, after = "".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])
                    folded, siblings, at = _hash(before, folded, after), siblings + before + after, at // 16
            out.append((row[0], trees[name][0][place], trees[name][-1][0], top[-1][0], _hash(siblings), folded,
                        folded == top[-1][0]))
    return out


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_proofs_equal_those_hashed_one_by_one(spark, sources):
    texts = ODD + random_texts(300)
    rows = [(i, t, None, None if i % sources == 0 else f"s{i % sources}") for i, t in enumerate(texts)]
    rows += [(5_000, "Alone", "en", "lone source"), (7, "a repeated id", "en", None), (None, "no id", "en", "s1")]
    change = lambda t: t.translate(str.maketrans(UPPER, LOWER)) if t else t
    got = merkle_manifest.prove_documents(_table(spark, rows), {"text": F.translate("text", UPPER, LOWER)})
    key = lambda r: (r[0] is not None, r)
    found, wanted = ({r[0:2]: r for r in map(tuple, part)} for part in (got.collect(), _proofs(rows, change)))
    assert len(found) == len(rows) and found == wanted, next((found[k], wanted.get(k)) for k in found if found[k] != wanted.get(k))
    assert {r[6] for r in found.values()} == {True, False}


def test_one_document_is_its_own_root(spark):
    proof = merkle_manifest.prove_documents(_table(spark, [(1, "only", "en", "s")]), {}).first()
    assert proof.leaf == proof.subroot == proof.root == proof.folded_root and proof.verified
    assert proof.proof_sha256 == _hash("")


def test_no_documents_no_proofs(spark):
    assert merkle_manifest.prove_documents(_table(spark, []), {}).count() == 0


# ---- quality classifier -------------------------------------------------------

def test_classifier_finds_bad_text_from_good_examples_alone(spark):
    pick = random.Random(9)
    good = [t for t in random_texts(900, seed=1) if len(t.split()) > 20]
    bad = [" ".join(w + pick.choice(["$$$", "###", "%%%"]) for w in t.split()) for t in good[:150]]
    texts = [(t, True) for t in good] + [(t, False) for t in bad]
    rows = [(i, t, is_good, is_good and i % 3 == 0) for i, (t, is_good) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, is_good boolean, trusted boolean")
    measured = docs.withColumn("measures", pu_quality.text_measures(F.col("text")))
    model = pu_quality.fit_quality(measured, len(good) / len(texts))
    judged = measured.where(~F.col("trusted")).select("is_good", (model.score("measures") >= 0.7).alias("kept"))
    right = judged.where(F.col("is_good") == F.col("kept")).count() / judged.count()
    assert right > 0.97


def test_classifier_scores_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(t, i % 2 == 0) for i, t in enumerate(ODD)], "text string, trusted boolean")
    measured = docs.select("trusted", pu_quality.text_measures(F.col("text")).alias("measures"))
    scores = [r[0] for r in measured.select(pu_quality.fit_quality(measured, 0.5).score("measures")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    for empty in (measured.limit(0), measured.withColumn("trusted", F.lit(False))):
        assert not pu_quality.fit_quality(empty, 0.5).weights.any()
    assert pu_quality.estimate_prior(spark.createDataFrame([], "quality int")) == 0.5
