"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Independent trees branch the
documents recursively: a node picks coordinates of a MinHash sketch and sends
each document to the child of the token that is smallest there, so similar
documents tend to stay together.  Small nodes are compared exhaustively, and
``TREES`` trees together miss next to no pair above the threshold.

1. Documents with equal sets form a class; only one per class goes on.
2. The trees find documents whose sketches agree loosely; the connected
   groups of these contain every sought link.
3. Within each group, links are confirmed on the full shingle sets.

Inside a group a pair is skipped only when its documents are already
connected, so thousands of copies cost little more than one comparison each
and no pair list is ever written.  Nodes and groups too large for one task
are dealt out in blocks that share pivot documents; documents that the pivots
leave unconnected are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.components import components
from collospark.llm.workers import kept
from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root, new_work_dir

SIMILAR_PERCENT = 80

TREES = 8
SKETCH = 64          # coordinates of a sketch, two bytes each
LOOSE = 0.6          # share of agreeing coordinates that makes a candidate
LEAF = 200           # nodes of at most this size are compared exhaustively
NODE_ROWS = 50_000   # larger nodes are branched by all tasks together
DEPTH = 6
GROUP_ROWS = 1_000   # documents whose full sets one task compares at a time
PIVOTS = 16
MAX_BROADCAST_ROWS = 1_000_000

KEPT_WORDS = 800_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, SKETCH, np.uint64)


class WordHashes(dict):
    """Stable 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``width`` words.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words is one shingle; one without words has none.
    """
    words = np.fromiter(map(hashes.__getitem__, (text or "").encode().lower().split()), np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k:len(words) - width + 1 + k]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hashes(tokens: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 4096):
        part = tokens[start:start + 4096]
        np.minimum(least, (part[None, :] * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def connect(labels: np.ndarray, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """Classes of connected rows, starting from ``labels`` (row numbers).

    ``similar(i)`` tells which rows are linked with row i.  Rows are compared
    with all others until those left are all connected with each other, so no
    link between different classes goes unseen.
    """
    labels, waiting = labels.copy(), np.ones(len(labels), bool)
    while True:
        rest = np.flatnonzero(waiting)
        sizes = np.bincount(labels[rest], minlength=1)
        outside = rest[labels[rest] != sizes.argmax()]
        if not len(outside):
            return labels
        waiting[outside[0]] = False
        joined = np.unique(labels[similar(outside[0])])
        labels[np.isin(labels, joined)] = labels[outside[0]]


def _edges(ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Each row's id beside the smallest id of its class, without the smallest itself."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, ids)
    least = least[labels]
    return [ids[ids != least], least[ids != least]]


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of at least two rows from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != groups[start]:
                if sum(map(len, held)) > 1:
                    yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held)


def compare_node(ids: np.ndarray, sketches: np.ndarray, seed: int) -> Iterator[list[np.ndarray]]:
    """Loose links inside a node: branch it while it is large, compare small nodes exhaustively."""
    enough = LOOSE * SKETCH
    if len(ids) > LEAF:
        parts = []
        for coordinate in np.random.default_rng(seed).choice(SKETCH, 2, replace=False):
            order = np.argsort(sketches[:, coordinate], kind="stable")
            values = sketches[order, coordinate]
            parts += np.split(order, np.flatnonzero(values[1:] != values[:-1]) + 1)
        if max(map(len, parts)) <= 0.7 * len(ids):
            for number, part in enumerate(parts):
                if len(part) > 1:
                    yield from compare_node(ids[part], sketches[part], seed + number + 1)
            return
        yield _edges(ids, connect(np.arange(len(ids)), lambda i: (sketches == sketches[i]).sum(axis=1) >= enough))
        return
    agree = (sketches[:, None, :] == sketches[None, :, :]).sum(axis=2) >= enough
    if agree.sum() > len(ids):
        yield _edges(ids, connect(np.arange(len(ids)), agree.__getitem__))


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose links of rows (node, id, sketch) sorted by node."""
    for node in _by_group(batches):
        ids = node.column(1).to_numpy()
        sketches = np.frombuffer(b"".join(node.column(2).to_pylist()), np.uint16).reshape(-1, SKETCH)
        for edges in compare_node(ids, sketches, node.column(0)[0].as_py() & 0xFFFFFFFF):
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in edges], ["a", "b"])


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (128 bits), roots (a token per tree) and sketch of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.binary()),
                        ("roots", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept(("word hashes",), WordHashes)
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text in batch.column(1):
                tokens = shingles(text.as_py(), width, hashes)
                least = min_hashes(tokens)
                row = (len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), least[:TREES].view(np.int64),
                       least.astype(np.uint16).tobytes())
                for column, value in zip(columns, row):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_hash binary, roots array<bigint>, sketch binary")


def _children(nodes: DataFrame) -> DataFrame:
    """Each row in two children of its node, by the tokens at two coordinates that the node picks."""
    def child(number: int) -> Column:
        at = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(SKETCH)).cast("int")
        return F.xxhash64("node", at, F.substring("sketch", 2 * at + 1, F.lit(2)))
    return nodes.select(F.explode(F.array(child(0), child(1))).alias("node"), "id", "sketch")


def _blocks(rows: DataFrame, key: str, sizes: DataFrame, block_rows: int) -> DataFrame:
    """Deal the groups ``key`` of ``rows`` into blocks that all hold the group's pivots.

    ``sizes`` has every such group with its row count ``n``.  The new key is
    ``key`` combined with the block.
    """
    blocks = F.ceil(F.col("n") / block_rows)
    sized = rows.join(broadcast_if_small(sizes, MAX_BROADCAST_ROWS), key)
    names = [c for c in rows.columns if c != key]
    own = sized.select(F.xxhash64(key, F.pmod(F.xxhash64("id"), blocks)).alias(key), *names)
    pivots = (sized.groupBy(key, "n", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PIVOTS)).alias("_slot"))
              .agg(F.min(F.struct(*names)).alias("_pivot"))
              .select(key, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_block"), "_pivot.*"))
    shared = pivots.select(F.xxhash64(key, "_block").alias(key), *names)
    return own.unionByName(shared).distinct() if "text" not in names else own.unionByName(shared)


def _unconnected(rows: DataFrame, links: DataFrame, sizes: DataFrame, block_rows: int) -> DataFrame:
    """Deal large groups anew, so that documents outside a group's largest class meet every block.

    ``rows`` has key, id, label and more, ``sizes`` every large group ``key``
    with its row count ``n``, and ``links`` (a, b) what the blocks have
    connected so far.  Groups that are all connected are left out.
    """
    labels = components(links).select("id", F.col("root").alias("_root"))
    labelled = (rows.join(broadcast_if_small(sizes, MAX_BROADCAST_ROWS), "key").join(labels, "id", "left")
                .withColumn("label", F.coalesce("_root", "label")).drop("_root"))
    classes = labelled.groupBy("key", "n", "label").agg(F.count(F.lit(1)).alias("_size"))
    rest = (classes.groupBy("key", "n").agg(F.max_by("label", F.struct("_size", "label")).alias("_main"),
                                            F.max("_size").alias("_most"))
            .where(F.col("_most") < F.col("n"))
            .select("key", "_main", F.ceil(F.col("n") / block_rows).alias("_blocks"),
                    F.ceil((F.col("n") - F.col("_most")) / block_rows).alias("_chunks"))).checkpoint()
    placed = labelled.drop("n").join(broadcast_if_small(rest, MAX_BROADCAST_ROWS), "key")
    names = [c for c in rows.columns if c != "key"]

    def spread(rows: DataFrame, block: Column, chunk: Column) -> DataFrame:
        return (rows.withColumn("_block", block).withColumn("_chunk", chunk)
                .select(F.xxhash64("key", "_block", "_chunk").alias("key"), *names))

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    return spread(placed, one_of("_blocks"), each_of("_chunks")).unionByName(
        spread(placed.where(F.col("label") != F.col("_main")), each_of("_blocks"), one_of("_chunks")))


def loose_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents with loosely agreeing sketches.  ``sets``: id, roots, sketch."""
    def compare(rows: DataFrame) -> DataFrame:
        return _dealt(rows.select("node", "id", "sketch"), "node").mapInArrow(_compare_nodes, "a bigint, b bigint")

    nodes = sets.select(F.posexplode("roots").alias("_tree", "_token"), "id", "sketch").select(
        F.xxhash64("_tree", "_token").alias("node"), "id", "sketch")
    ready = None
    for depth in range(DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > NODE_ROWS).checkpoint()
        large = not sizes.isEmpty()
        small = nodes.join(broadcast_if_small(sizes, MAX_BROADCAST_ROWS), "node", "left_anti") if large else nodes
        ready = ready.unionByName(small) if ready else small
        if not large:
            return compare(ready)
        nodes = nodes.join(broadcast_if_small(sizes.select("node"), MAX_BROADCAST_ROWS), "node", "left_semi")
        if depth < DEPTH:
            nodes = _children(nodes)
    first = compare(ready.unionByName(_blocks(nodes, "node", sizes, NODE_ROWS))).checkpoint()
    rows = nodes.select(F.col("node").alias("key"), "id", F.col("id").alias("label"), "sketch")
    rest = _unconnected(rows, first, sizes.withColumnRenamed("node", "key"), NODE_ROWS)
    return first.unionByName(compare(rest.withColumnRenamed("key", "node")))


def confirm(members: DataFrame, width: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of every group, found on full shingle sets.

    ``members`` has key, id, label and text; documents with equal labels are
    already known to be connected.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept(("word hashes",), WordHashes)
        for group in _by_group(batches):
            ids = group.column(1).to_numpy()
            sets = [shingles(text.as_py(), width, hashes) for text in group.column(3)]
            sizes = np.array([len(s) for s in sets])
            tokens, places = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes

            def similar(i: int) -> np.ndarray:
                marked = np.zeros(len(tokens), bool)
                marked[places[starts[i]:starts[i] + sizes[i]]] = True
                common = np.add.reduceat(marked[places], starts, dtype=np.int64)
                return 100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)

            known = np.unique(group.column(2).to_numpy(), return_inverse=True)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(e, pa.int64()) for e in _edges(ids, connect(known, similar))], ["a", "b"])

    return _dealt(members.select("key", "id", "label", "text"), "key").mapInArrow(compare, "a bigint, b bigint")


def confirmed_links(groups: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(id, root) of truly similar documents, from candidate ``groups`` (id, root)."""
    spark = groups.sparkSession
    roots = groups.select("root").distinct().select(F.col("root").alias("id"), "root")
    members = groups.unionByName(roots)
    path = new_work_dir(spark, "near-duplicate-texts")
    (texts.join(members, "id").select(F.col("root").alias("key"), "id", F.col("id").alias("label"), "text")
     .write.parquet(path))
    members = spark.read.parquet(path)
    large = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_ROWS)).checkpoint()
    if large.isEmpty():
        return components(confirm(members, width))
    sizes = broadcast_if_small(large, MAX_BROADCAST_ROWS)
    dealt = members.join(sizes, "key", "left_anti").unionByName(_blocks(members, "key", large, GROUP_ROWS))
    first = confirm(dealt, width).checkpoint()
    pairs = _unconnected(members, first, large, GROUP_ROWS)
    return components(first.unionByName(confirm(pairs, width)))


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity
    of at least ``SIMILAR_PERCENT`` percent are linked; ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks the documents that
    have that id.  Texts without words are linked with nothing.  Rows without
    an id are linked with nothing, have no component and are kept; rows that
    share an id are judged by their own texts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "near-duplicate-sets")
    signatures(docs, width).write.parquet(path)
    signed = spark.read.parquet(path)
    sets = (signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_hash")
            .agg(F.min(F.struct("doc_id", "roots", "sketch")).alias("least"))
            .select("set_hash", F.col("least.doc_id").alias("id"), "least.roots", "least.sketch"))
    groups = components(loose_links(sets.select("id", "roots", "sketch")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    links = confirmed_links(groups, texts, width)
    classes = (sets.select(F.col("set_hash").alias("_hash"), "id").join(links, "id", "left")
               .select("_hash", F.coalesce("root", "id").alias("_root")))
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_hash"))
    component = F.coalesce("_root", "doc_id")
    return (signed.join(classes, linked == F.col("_hash"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
