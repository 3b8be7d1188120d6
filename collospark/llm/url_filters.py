"""URL filtering with a cascade of Bloom filters instead of joins.

A block list is a set of keys such as ``example.org`` or ``example.org/es/``:
a host, which also stands for its subdomains, and perhaps the start of a path.
A key such as ``#example.org/es/7`` stands for that address alone.  One
Bloom filter of the listed keys would also admit a few others.  The cascade
knows every key that the corpus can ask for, so its second filter encodes
exactly those false positives, its third the listed keys that the second
wrongly holds, and so on until none is left.  Membership is then exact for
the whole corpus, in a few bits per listed key that fit into every task.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.session import checkpoint_root

# Largest filter sent to the tasks: some 100 million listed keys.  Longer lists are joined.
MAX_BYTES = 1 << 28

# What a page must hold to be worth reading, and when a whole host is not.
MIN_DIFFERENT_WORDS = 50
MIN_HOST_ADDRESSES = 10
MAX_THIN_SHARE = 0.5

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def page_text(html: Column) -> Column:
    """What a reader sees of a page, without menus; elements that never end last to the end of the page."""
    hidden = r"(?is)<(head|script|style|nav)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
    return F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(html, hidden, " "), "<[^<>]*>", " "), r"\s+", " "))


def address_key(host: Column, path: Column) -> Column:
    """The key of one address; no host holds a ``#``."""
    return F.concat(F.lit("#"), host, path)


def thin_addresses(pages: DataFrame) -> DataFrame:
    """Block list (key) of the addresses and hosts of a ``pages`` table (url, html) without text worth reading.

    An address is listed when none of its pages has ``MIN_DIFFERENT_WORDS``
    different words, a null page having none.  A host is listed as a whole
    when more than ``MAX_THIN_SHARE`` of at least ``MIN_HOST_ADDRESSES``
    addresses are.  Urls without a host are left out.
    """
    checkpoint_root(pages.sparkSession)
    words = F.size(F.array_distinct(F.split(F.lower(page_text(F.coalesce("html", F.lit("")))), " ")))
    addresses = (pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), words.alias("words"))
                 .where(F.length("host") > 0).groupBy("host", "path")
                 .agg((F.max("words") < MIN_DIFFERENT_WORDS).alias("thin")).checkpoint())
    hosts = (addresses.groupBy("host").agg(F.count("*").alias("n"), F.avg(F.col("thin").cast("int")).alias("share"))
             .where((F.col("n") >= MIN_HOST_ADDRESSES) & (F.col("share") > MAX_THIN_SHARE)))
    return (addresses.where("thin").select(address_key(F.col("host"), F.col("path")).alias("key"))
            .unionByName(hosts.select(F.col("host").alias("key"))))


# One Bloom filter: its bits in 64-bit words, and the number of hash functions.
Level = tuple[np.ndarray, int]


def bit_positions(one: np.ndarray, two: np.ndarray, number: int, size: int, hashes: int) -> np.ndarray:
    """Bits of keys in the filter of a level, one row per hash function, from two hashes of each key."""
    mixed = one ^ (two + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    step = (two ^ mixed >> np.uint64(29)) | np.uint64(1)
    return (mixed + np.arange(hashes, dtype=np.uint64)[:, None] * step) % np.uint64(size)


def holds(level: Level, one: np.ndarray, two: np.ndarray, number: int) -> np.ndarray:
    """Whether each key passes the filter of the level ``number``."""
    bits, hashes = level
    at = bit_positions(one, two, number, 64 * len(bits), hashes)
    return ((bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).astype(bool).all(axis=0)


def listed(levels: list[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each key is a listed one: the first level without it decides, odd levels holding exceptions."""
    answer = np.full(len(one), len(levels) % 2 == 1)
    open_rows = np.ones(len(one), bool)
    for number, level in enumerate(levels):
        absent = open_rows & ~holds(level, one, two, number)
        answer[absent] = number % 2 == 1
        open_rows &= ~absent
    return answer


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two")).distinct()


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def words_needed(count: int, rate: float) -> int:
    """64-bit words of a filter of ``count`` keys with the given rate of false positives."""
    return ceil(count * log2(1 / rate) / log(2) / 64) or 1


def build_level(keys: DataFrame, count: int, rate: float, number: int) -> Level:
    """A filter of ``count`` hashed keys with the given rate of false positives.

    Tasks set bits in words; words are merged by bit-wise or, so only the
    finished filter reaches the caller.
    """
    words, hashes = words_needed(count, rate), max(1, round(log2(1 / rate)))

    @F.arrow_udf("array<bigint>")
    def positions(one: pa.Array, two: pa.Array) -> pa.Array:
        at = bit_positions(_numbers(one), _numbers(two), number, 64 * words, hashes)
        return pa.array(list(at.T.astype(np.int64)), pa.list_(pa.int64()))

    at = keys.select(F.explode(positions("one", "two")).alias("at"))
    merged = (at.groupBy(F.shiftright("at", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(words, np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bits, hashes


def passes(spark: SparkSession, level: Level, number: int) -> Column:
    """Whether hashed keys pass one filter."""
    shared = spark.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def test(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(holds(shared.value, _numbers(one), _numbers(two), number))

    return test("one", "two")


def build_cascade(keys: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES) -> list[Level] | None:
    """Filters that together tell the listed ``keys`` from all others of ``universe`` (both: key).

    None if a filter would take more than ``max_bytes``.
    """
    universe_keys = _hashed(universe)
    inside = _hashed(keys).join(universe_keys, ["one", "two"], "left_semi").checkpoint()
    outside = universe_keys.join(inside, ["one", "two"], "left_anti").checkpoint()
    levels: list[Level] = []
    n_inside, n_outside = inside.count(), outside.count()
    rate = min(0.5, n_inside / (sqrt(2) * n_outside)) if n_inside and n_outside else 0.5
    encoded, others, count = inside, outside, n_inside
    while count:
        if 8 * words_needed(count, rate) > max_bytes:
            return None
        levels.append(build_level(encoded, count, rate, len(levels)))
        wrong = others.where(passes(keys.sparkSession, levels[-1], len(levels) - 1)).checkpoint()
        encoded, others, count, rate = wrong, encoded, wrong.count(), 0.5
    return levels


def member(spark: SparkSession, keys: Column, levels: list[Level]) -> Column:
    """For an array of keys, an array that tells which ones are listed."""
    shared: Broadcast = spark.sparkContext.broadcast(levels)

    @F.arrow_udf("array<boolean>")
    def test(one: pa.Array, two: pa.Array) -> pa.Array:
        found = listed(shared.value, _numbers(one.flatten()), _numbers(two.flatten()))
        starts = pa.array(np.cumsum([0, *(len(x) for x in one)], dtype=np.int32))
        return pa.ListArray.from_arrays(starts, pa.array(found))

    return test(F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(F.lit(1), k)))


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Keys that could fit a URL: its address, then last labels of its host with the start of its path, longest first.

    ``shapes`` are the pairs of label count and path length that listed keys have.
    """
    labels = F.split(host, r"\.")
    keys = [F.when((F.size(labels) >= n) & (F.length(path) >= size),
                   F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, size)))
            for n, size in shapes]
    longest_first = F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(b) - F.length(a))
    return F.concat(F.array(address_key(host, path)), longest_first)


def _join_listed(asked: DataFrame, keys: DataFrame) -> DataFrame:
    """``asked`` with the listed ones of its ``_keys`` as ``_fitting``, for lists too long for a filter."""
    urls = asked.select("host", "path", "_keys").distinct()
    found = (urls.select("host", "path", F.explode("_keys").alias("key")).join(keys, "key", "left_semi")
             .groupBy("host", "path").agg(F.collect_set("key").alias("_found")))
    fitting = F.filter("_keys", lambda k: F.array_contains("_found", k))
    return asked.join(found, ["host", "path"], "left").withColumn("_fitting", F.coalesce(fitting, F.array().cast("array<string>")))


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page's url.

    ``rules`` maps keys such as ``example.org/es/`` to verdicts; the longest rule
    that fits a url decides.
    Where none fits, a url is blocked when its address, its host, or a domain
    above it, is in ``blocked`` (key), and allowed otherwise.  Null urls and urls
    without ``://`` have no host and are allowed.  Lists that need a filter of
    more than ``max_bytes`` are joined instead.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    listed_keys = blocked.select("key").where(F.length("key") > 0)
    keys = listed_keys.unionByName(spark.createDataFrame([(r,) for r in rules], "key string")) if rules else listed_keys
    shape = F.struct((F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels")),
                     (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("path"))
    # Few shapes exist: a host has at most 127 labels, and only rules have long paths.
    shapes = [tuple(r[0]) for r in keys.where(~F.col("key").startswith("#")).select(shape.alias("shape")).distinct().collect()]
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    asked = parts.withColumn("_keys", _candidates(F.col("host"), F.col("path"), shapes))
    levels = build_cascade(keys, asked.select(F.explode("_keys").alias("key")).distinct(), max_bytes)
    if levels is None:
        found = _join_listed(asked, keys)
    else:
        pairs = F.arrays_zip(F.col("_keys").alias("key"), F.col("_listed").alias("listed"))
        found = (asked.withColumn("_listed", member(spark, F.col("_keys"), levels))
                 .withColumn("_fitting", F.transform(F.filter(pairs, lambda k: k.listed), lambda k: k.key)))
    verdicts = reduce(lambda rest, rule: rest.when(F.col("rule") == rule, F.lit(rules[rule])), rules,
                      F.when(F.lit(False), F.lit("")))
    return found.withColumn("rule", F.get(F.filter("_fitting", lambda k: k.isin(*rules)), 0)).select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdicts, F.when(F.size("_fitting") > 0, F.lit("block")), F.lit("allow")).alias("verdict"))
