"""Word vectors recover planted structure in made-up pair scores."""

from __future__ import annotations

from collospark.operators.vectors import similar_words, word_vectors


def test_vectors_group_words_that_share_partners(spark):
    # Made-up scores: first words a* pair strongly with second words x*,
    # first words b* with y*; the two groups never meet.
    rows = []
    for i in range(8):
        for j in range(8):
            rows.append((199, f"a{i}", f"x{j}", 50.0 + (i + j) % 3))
            rows.append((199, f"b{i}", f"y{j}", 40.0 + (i * j) % 4))
    rows.append((200, "a0", "x0", 5.0))
    rows.append((200, "zz", "x0", 0.0))
    scores = spark.createDataFrame(rows, "decade int, w1 string, w2 string, llr double")
    vectors = word_vectors(scores, rank=4, max_iter=15).cache()
    got = {(r["decade"], r["word"]) for r in vectors.collect()}
    assert (200, "zz") not in got and (200, "a0") in got and (199, "y3") in got
    near = [r["word"] for r in similar_words(vectors, 199, "a0", k=7).collect()]
    assert sorted(near) == [f"a{i}" for i in range(1, 8)]
    near_y = [r["word"] for r in similar_words(vectors, 199, "y0", k=7, role="as_second").collect()]
    assert sorted(near_y) == [f"y{i}" for i in range(1, 8)]
