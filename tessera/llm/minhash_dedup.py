"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Texts with equal shingle sets are one node. Nodes meet in the buckets of their
signatures' bands. Two nodes that meet are compared a batch of hash values at a
time; once the posterior probability that their similarity reaches the
threshold is below ``MISS``, the pair is dropped. Pairs that survive are
verified on the whole shingle sets.

Only what links connect is asked for, so most pairs of a large bucket need no
verification. First every node is paired with the first one of its bucket, then
each component with the node most similar to it in every bucket. What is left
are nodes that may reach the threshold but are not connected yet: these are
grouped, and only pairs of different components within a group are verified,
in blocks.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.near_duplicates import overlaps, shingle_sets, tree, whole_groups
from tessera.llm.scratch import materialize
from tessera.llm.tokens import mix, no_nulls, pieces, ranges

SHINGLE_WORDS = 3
# Least similarity of linked documents, in hundredths.
THRESHOLD = 85
# Two documents at the threshold miss each other in every bucket once in 140,000 times.
BANDS, BAND_VALUES = 25, 6
# Hash values compared at a time, and the chance to drop a pair that reaches the threshold.
BATCH = 25
MISS = 1e-4
# Nodes of a bucket that one task compares with each other.
BLOCK = 512


def least_equal(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(n, m): a pair with fewer than m equal values among the first n is dropped.

    Before any comparison all similarities count as equally likely. After m of n
    equal values the similarity follows a beta distribution, and the part of it
    above the threshold is a sum of binomial terms.
    """
    found = []
    for n in range(BATCH, BANDS * BAND_VALUES + 1, BATCH):
        terms = [comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(n + 2)]
        found.append((n, int(np.searchsorted(np.cumsum(terms)[:n + 1], miss))))
    return found


def surviving(signature: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows of ``signature`` may reach the threshold, and their shares of equal values."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), np.int64)
    done = 0
    for n, least in least_equal(threshold):
        equal[alive] += (signature[left[alive], done:n] == signature[right[alive], done:n]).sum(1)
        alive, done = alive[equal[alive] >= least], n
    return alive, equal[alive] / done


def _sign(width: int):
    values = BANDS * BAND_VALUES
    seeds = mix(np.arange(1, 2 * values + 1, dtype=np.uint64) + np.uint64(1 << 32))
    scale, shift = (seeds[:values] | np.uint64(1)).astype(np.uint32), seeds[values:].astype(np.uint32)

    def run(batches):
        for batch in batches:
            for first, part in pieces(no_nulls(batch.column("text"))):
                sets, count = shingle_sets(part, width)
                full = np.flatnonzero(count)
                if not len(full):
                    continue
                starts = (np.cumsum(count) - count)[full]
                short = (sets >> np.uint64(32)).astype(np.uint32)
                signature = np.stack([np.minimum.reduceat(short * a + b, starts) for a, b in zip(scale, shift)], axis=1)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for i in range(BAND_VALUES):
                    keys = mix(keys + signature[:, i * BANDS:(i + 1) * BANDS])
                ends = np.arange(len(full) + 1, dtype=np.int32) * BANDS
                rows = pa.array(full + first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(rows), batch.column("place").take(rows),
                    pa.array(np.add.reduceat(mix(sets), starts).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(sets, starts).view(np.int64)), pa.array(count[full]),
                    pa.array(list(map(bytes, (signature >> np.uint32(16)).astype(np.uint16))), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                    ["id", "place", "sum", "xor", "n_shingles", "signature", "bands"])
    return run


def _sets(width: int):
    def run(batches):
        for batch in batches:
            for first, part in pieces(no_nulls(batch.column("text"))):
                sets, count = shingle_sets(part, width)
                ends = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(first, len(part)),
                     pa.ListArray.from_arrays(ends, pa.array(sets.view(np.int64)))], ["node", "shingles"])
    return run


def _signatures(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), np.uint16).reshape(len(values), -1)


def _compare_rows(threshold: float):
    """Drop pairs that are given as rows with both signatures."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                both = np.concatenate([_signatures(batch.column("left")), _signatures(batch.column("right"))])
                rows = np.arange(batch.num_rows)
                alive = pa.array(surviving(both, rows, rows + batch.num_rows, threshold)[0])
                yield pa.RecordBatch.from_arrays([batch.column("a").take(alive), batch.column("b").take(alive)], ["a", "b"])
    return run


def _pairs(edges: np.ndarray, most: int = 200_000):
    """All pairs of rows of the same group, about ``most`` at a time."""
    later = np.repeat(edges[1:], np.diff(edges)) - np.arange(edges[-1]) - 1
    total = np.cumsum(later)
    first = 0
    while first < len(later):
        last = max(int(np.searchsorted(total, total[first] - later[first] + most, "right")), first + 1)
        rows = np.arange(first, last)
        yield np.repeat(rows, later[rows]), ranges(rows + 1, later[rows])
        first = last


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of n rows as the given ones, fewer than n."""
    root = tree(n, left, right)
    joined = np.flatnonzero(root != np.arange(n))
    return joined, root[joined]


def _compare_blocks(threshold: float, best_only: bool):
    """Pairs of nodes of different components in each block that may reach the threshold.

    With ``best_only`` these are the most similar pair of each component, else as
    many pairs as connect what all of them connect.
    """
    def run(batches):
        for table, edges in whole_groups(batches, _BLOCK_KEYS):
            signature = _signatures(table["signature"])
            node, root, home, low, high = (np.asarray(table[c]) for c in ("node", "root", "home", "low", "high"))
            found = []
            for left, right in _pairs(edges):
                apart = (root[left] != root[right]) & ((low[left] == high[left]) | (home[left] != home[right]))
                left, right = left[apart], right[apart]
                alive, share = surviving(signature, left, right, threshold)
                left, right = left[alive], right[alive]
                found.append((left, right, share) if best_only else _forest(len(node), left, right))
            left, right, *share = map(np.concatenate, zip(*found))
            if best_only:
                group = np.searchsorted(edges, np.tile(left, 2), "right")
                own = np.concatenate([root[left], root[right]])
                order = np.lexsort((-np.tile(share[0], 2), own, group))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(group[order]) != 0) | (np.diff(own[order]) != 0)
                chosen = np.unique(order[new] % max(len(left), 1))
                left, right = left[chosen], right[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], ["a", "b"])
    return run


def _verify_blocks(threshold: int):
    """Links between different components in each block, by the whole shingle sets."""
    def run(batches):
        for table, edges in whole_groups(batches, _BLOCK_KEYS):
            node, root, home, low, high = (np.asarray(table[c]) for c in ("node", "root", "home", "low", "high"))
            lists = table["shingles"].combine_chunks()
            ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            shingles, count = np.asarray(lists.flatten()), np.diff(ends)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                common = overlaps(shingles[ends[a]:ends[b]], count[a:b]).astype(np.int64)
                alike = 100 * common >= threshold * (count[a:b, None] + count[None, a:b] - common)
                left, right = np.nonzero(np.triu(alike & (root[a:b, None] != root[None, a:b]), 1))
                left, right = _forest(b - a, left, right)
                yield pa.RecordBatch.from_arrays([pa.array(node[a + left]), pa.array(node[a + right])], ["a", "b"])
    return run


_BLOCK_KEYS = ["key", "low", "high"]


def _blocks(members: DataFrame) -> DataFrame:
    """Buckets with several components, dealt into blocks for comparison.

    The nodes of a bucket's largest component are dealt into some parts, the
    others into parts of their own. A block joins two parts, and no block joins
    two parts of the largest component. So a few nodes beside a large component
    cost little, and no block holds more than about two parts' nodes.
    """
    sizes = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("main")).filter("all > main.n")
    parts = sizes.select("key", F.col("main.root").alias("main"),
                         F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("others"),
                         F.ceil(F.col("main.n") / BLOCK).cast("int").alias("mains"))
    place, is_main = F.xxhash64("node"), F.col("root") == F.col("main")
    home = F.when(is_main, F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others")))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    return (members.join(parts, "key").withColumn("home", home.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("key", "node", "root", "home", F.least("home", "other").alias("low"),
                    F.greatest("home", "other").alias("high")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD,
                    width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: the id, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct shingles of ``width`` words, with A-Z in
    lower case; a text with fewer words has one shingle of them all. Documents
    are linked when their sets' intersection is at least ``threshold``
    hundredths of the union, which must be 85 or more. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document with that id.

    Null texts and texts without words have no shingles and no links. A null id
    has no part in the choice of the smallest one; such a row is kept only if
    its component has no id at all. Rows that share an id count as documents of
    their own, and each that has the smallest id is kept.
    """
    if threshold < THRESHOLD:
        raise ValueError("the bands are laid out for thresholds of 85 hundredths and more")
    text = F.col(text_col).cast("string")
    table = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("place"))
    kind = table.schema["id"].dataType.simpleString()
    signed = materialize(table.mapInArrow(
        _sign(width), f"id {kind}, place long, sum long, xor long, n_shingles long, signature binary, bands array<long>"),
        "signatures")
    nodes = materialize(signed.groupBy("sum", "xor").agg(
        F.min("place").alias("place"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    signatures = nodes.select("node", "signature")
    entries = nodes.select(F.explode("bands").alias("key"), "node")
    shared = entries.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = materialize(entries.join(shared, "key").select("key", "node", "first"), "buckets")

    met = nodes.select("node", "place").join(members.select("node").distinct(), "node")
    sets = materialize(table.select("place", "text").join(met, "place").dropDuplicates(["place"]).select("node", "text")
                       .mapInArrow(_sets(width), "node long, shingles array<long>"), "shingles")

    def with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        return (pairs.join(values.select(F.col("node").alias("a"), F.col(name).alias("left")), "a")
                .join(values.select(F.col("node").alias("b"), F.col(name).alias("right")), "b"))

    def verified(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("left", "right"))
        union = F.size("left") + F.size("right") - both
        return materialize(with_both(pairs, sets, "shingles").filter(100 * both >= threshold * union).select("a", "b"),
                           "links")

    stars = members.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = verified(with_both(stars, signatures, "signature").mapInArrow(_compare_rows(threshold / 100), "a long, b long"))

    def in_blocks(keyed: DataFrame, values: DataFrame) -> DataFrame:
        placed = keyed.join(components(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
        return (_blocks(placed).join(values, "node").repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS))

    pair = "a long, b long"
    links = links.unionByName(verified(in_blocks(members, signatures).mapInArrow(
        _compare_blocks(threshold / 100, best_only=True), pair).distinct()))
    alike = in_blocks(members, signatures).mapInArrow(_compare_blocks(threshold / 100, best_only=False), pair)
    groups = components(alike).withColumnRenamed("root", "key")
    links = links.unionByName(materialize(
        in_blocks(groups, sets).mapInArrow(_verify_blocks(threshold), pair), "links"))

    roots = nodes.select("sum", "xor", "node").join(components(links), "node", "left") \
        .select("sum", "xor", F.coalesce("root", "node").alias("root"))
    found = signed.select("id", "sum", "xor", "n_shingles").join(roots, ["sum", "xor"])
    least = found.groupBy("root").agg(F.min("id").alias("component_id"))
    shingled = found.join(least, "root").select("id", "n_shingles", "component_id")
    bare = table.filter("text is null or not text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(
        "id", F.lit(0).cast("long").alias("n_shingles"), F.col("id").alias("component_id"))
    return shingled.unionByName(bare).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
