"""How far each source's use of words departs from other sources of its language.

Copies would be tokenized over and over, so identical texts of a language
are first collapsed into one row that remembers how often each source holds
it.  Each text is then split into terms once, and its counts are weighted by
those numbers.

Sources are compared by smoothed, scaled shares of every kept term.  Most
terms miss from most sources, and all terms with the same count in a source
and none in another add the same value.  A pair of sources is therefore summed
from the terms that both hold, and from how many terms of each source have
which count.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.operators.sizing import broadcast_if_small, join_spread
from collospark.session import checkpoint_root, new_work_dir

# ASCII letters and everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Sources of all languages looked at before documents learn their source's number by a shuffle.
MAX_SOURCES = 100_000
SCALE = 1_000_000_000

# Terms that a task counts before it passes them on, and rows that it passes on at once.
KEPT_TERMS = 500_000
ROWS_AT_ONCE = 50_000


def _div(a: Column, b: Column) -> Column:
    """Whole-number division of non-negative numbers."""
    return F.call_function("div", a, b)


def share(count: Column, total: Column, kept_terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences, scaled, at least 1."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return _div(scaled, F.greatest(total + 2 * kept_terms, F.lit(1)).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """How far two scaled shares lie apart: (p - q)² / (p + q), rounded down."""
    return _div((p - q) * (p - q), p + q)


def collapse_copies(docs: DataFrame) -> DataFrame:
    """One row per language and text: lang, text and ``copies``, the number of rows of each source.

    Only digests meet while copies are counted, so the text is shuffled once,
    after each task has dropped its own repeats.
    """
    keyed = docs.withColumn("_digest", F.sha2("text", 256))
    copies = (keyed.groupBy("lang", "_digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "_digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = keyed.groupBy("lang", "_digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "_digest"]).select("lang", "text", "copies")


def term_counts(collapsed: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n`` and documents ``df``, copies counted in full.

    Tasks add up their own texts first.  The rows are dealt by language and
    term, so that later sums by source and over all sources need no new shuffle.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], tuple[Counter, Counter]] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, df) in counts.items():
                for at in range(0, len(n), ROWS_AT_ONCE):
                    part = list(islice(n, at, at + ROWS_AT_ONCE))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(part), pa.string()), "source": pa.array([source] * len(part), pa.int32()),
                        "term": pa.array(part, pa.string()), "n": [n[t] for t in part], "df": [df[t] for t in part]})
            counts.clear()

        for batch in batches:
            for lang, text, copies in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), batch["copies"].to_pylist()):
                # Lower-casing bytes changes A-Z only.
                terms = TERM.findall(text.as_py().lower())
                for copy in copies:
                    n, df = counts.setdefault((lang, copy["source"]), (Counter(), Counter()))
                    if copy["n"] == 1:
                        n.update(terms)
                        df.update(set(terms))
                    else:
                        for term, times in Counter(terms).items():
                            n[term] += times * copy["n"]
                            df[term] += copy["n"]
            if sum(len(n) for n, _ in counts.values()) > KEPT_TERMS:
                yield from found()
        yield from found()

    return (collapsed.select("lang", "text", "copies")
            .mapInArrow(of_task, "lang string, source int, term string, n bigint, df bigint")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("df").alias("df")))


def kept_terms(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in enough documents of their language: lang, term, ``total`` and ``held``, the count by source."""
    return (counts.groupBy("lang", "term")
            .agg(F.sum("df").alias("df"), F.sum("n").alias("total"),
                 F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held"))
            .where(F.col("df") >= min_documents).select("lang", "term", "total", "held"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """:func:`share` of whole arrays, ``totals`` being what it divides by; three digits at a time, so nothing overflows."""
    value, rest = np.zeros_like(totals), counts + 2
    for _ in range(3):
        rest = rest * 1000
        value, rest = value * 1000 + rest // totals, rest % totals
    return value + 1


def _shared_terms(terms: DataFrame) -> DataFrame:
    """What the terms that both sources hold add beyond what each source's own counts say.

    ``terms`` has lang, ``held``, and the ``sizes`` of the language's sources and its number of ``kept`` terms.
    """

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, entries = batch["held"], batch["held"].flatten()
            number, n = (entries.field(name).to_numpy() for name in ("source", "n"))
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            lang = np.array(batch["lang"].to_pylist(), object)
            for name in set(lang):
                sums: Counter = Counter()
                mine = (lang == name)[row]
                first = int(np.argmax(lang == name))
                totals = np.array(batch["sizes"][first].as_py(), np.int64) + 2 * batch["kept"][first].as_py()
                r, s = row[mine], number[mine]
                a, b = shares(n[mine], totals[s]), shares(np.zeros_like(s, np.int64), totals[s])
                # Entries of one term are neighbours: compare each with the next, the one after, and so on.
                for step in range(1, int(lists.value_lengths().to_numpy().max(initial=1))):
                    both = np.flatnonzero(r[step:] == r[:-step])
                    i, j = both, both + step
                    value = apart(a[i], a[j]) - apart(a[i], b[j]) - apart(b[i], a[j]) + apart(b[i], b[j])
                    pairs, at = np.unique(np.stack([s[i], s[j]]), axis=1, return_inverse=True)
                    found = np.zeros(pairs.shape[1], np.int64)
                    np.add.at(found, at.ravel(), value)
                    for x, y, total in zip(*pairs.tolist(), found.tolist()):
                        sums[x, y] += total
                if sums:
                    yield pa.RecordBatch.from_pydict({
                        "lang": [name] * len(sums), "source": pa.array([x for x, _ in sums], pa.int32()),
                        "item": pa.array([y for _, y in sums], pa.int32()), "value": list(sums.values())})

    one_way = (terms.select("lang", "held", "sizes", "kept").mapInArrow(of_task, "lang string, source int, item int, value bigint")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("shared")))
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "shared")
    return one_way.unionByName(other_way)


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source of a language with its other sources and with the language.

    ``docs`` has text, lang and source; nulls count as ''.  Returns lang,
    source, part, item, value and rank.  Part ``pair`` has each other source of
    the language as item and the summed divergence as value; part ``term`` the
    ``top_terms`` terms that the source uses more than its language does.
    Ranks run from the largest value, ties by item.  Sources without a kept
    term are compared too; a language without one has value 0 throughout.
    The result has a row for every two sources of a language, which the number
    of sources must allow.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    # Sources are numbered within their language, so that counts carry no names.
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = docs.select("lang", "source").distinct().withColumn("number", number).checkpoint()
    numbered = docs.join(broadcast_if_small(sources, MAX_SOURCES), ["lang", "source"]).select(
        "lang", F.col("number").alias("source"), "text")
    path = new_work_dir(spark, "source-terms")
    kept_terms(term_counts(collapse_copies(numbered)), min_documents).write.parquet(path)
    terms = spark.read.parquet(path)

    # How many terms of a source occur how often in it.
    repeats = (terms.select("lang", F.inline("held").alias("number", "n"))
               .groupBy("lang", "number", "n").agg(F.count(F.lit(1)).alias("terms")).checkpoint())
    own = repeats.groupBy("lang", "number").agg(F.sum(F.col("n") * F.col("terms")).alias("size"),
                                                F.sum("terms").alias("terms"))
    groups = sources.join(own, ["lang", "number"], "left").na.fill(0, ["size", "terms"]).checkpoint()
    languages = groups.groupBy("lang").agg(
        F.sum("size").alias("lang_size"),
        F.transform(F.sort_array(F.collect_list(F.struct("number", "size"))), lambda s: s["size"]).alias("sizes"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    languages = languages.join(kept, "lang", "left").na.fill(0, ["kept"]).checkpoint()

    sized = join_spread(terms, languages, ["lang"], ["term"], "inner")

    # Every two sources of a language, the first of them compared with the second.
    a = groups.select("lang", "source", "number", "size", F.col("terms").alias("own_terms"))
    b = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("item_number"),
                      F.col("size").alias("item_size"), F.col("terms").alias("item_terms"))
    pairs = (a.join(b, "lang").where(F.col("number") != F.col("item_number"))
             .join(languages.select("lang", "kept"), "lang"))
    absent = [share(F.lit(0), F.col(size), F.col("kept")) for size in ("size", "item_size")]
    alone = (repeats.join(pairs, ["lang", "number"])
             .groupBy("lang", "number", "item_number").agg(F.sum(
                 F.col("terms") * divergence(share(F.col("n"), F.col("size"), F.col("kept")), absent[1])).alias("alone")))
    other_alone = alone.select("lang", F.col("item_number").alias("number"), F.col("number").alias("item_number"),
                               F.col("alone").alias("item_alone"))
    shared = _shared_terms(sized).withColumnsRenamed({"source": "number", "item": "item_number"})
    keys = ["lang", "number", "item_number"]
    summed = (pairs.join(shared, keys, "left").join(alone, keys, "left").join(other_alone, keys, "left")
              .na.fill(0, ["shared", "alone", "item_alone"]))
    in_neither = (F.col("kept") - F.col("own_terms") - F.col("item_terms")) * divergence(*absent)
    pair_rows = summed.select("lang", "source", F.lit("pair").alias("part"), "item",
                              (F.col("shared") + F.col("alone") + F.col("item_alone") + in_neither).alias("value"))

    p = share(F.col("n"), F.get("sizes", F.col("number")), F.col("kept"))
    q = share(F.col("total"), F.col("lang_size"), F.col("kept"))
    typical = (sized.select("lang", "term", "sizes", "kept", q.alias("q"), F.inline("held").alias("number", "n"))
               .withColumn("p", p).where(F.col("p") > F.col("q"))
               .join(groups.select("lang", "number", "source"), ["lang", "number"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       divergence(F.col("p"), F.col("q")).alias("value")))
    best_first = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(best_first)) for rows in (pair_rows, typical)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
