"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

Texts with equal shingle sets are collapsed first. The others get MinHash
signatures and meet where a band of their signatures agrees. There, pairs are
compared a few hash values at a time, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below
``TOLERANCE``. The pairs that survive group the texts; inside each group all
similarities are computed exactly from the whole shingle sets.

Groups of any size are cut into blocks of at most ``BLOCK`` texts and compared
block by block in different tasks. A task returns sums and a spanning tree,
never a list of all pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.scratch import as_rows, materialize, whole_text
from tessera.llm.tokens import find_words, mix, no_nulls, pieces

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Bands of hash values; a pair at the threshold misses them all once in 150,000 times.
BANDS, BAND_VALUES = 30, 5
# Hash values compared at a time, and the probability below which a pair is dropped.
STEP = 30
TOLERANCE = 1e-4
BLOCK = 512


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return (seeds[:n] | np.uint64(1)).astype(np.uint32), seeds[n:].astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, one text after the other, and their number.

    A text shorter than ``width`` words has one shingle of all its words.
    """
    words = find_words(texts)
    count = np.bincount(words.row, minlength=len(texts))
    n = len(words.hash)
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        left = max(n - i, 0)
        inside = words.row[:left] == words.row[i:]
        rolled[:left] = np.where(inside, rolled[:left] * np.uint64(0x2545F4914F6CDD1D) + words.hash[i:], rolled[:left])
    first = np.cumsum(count) - count
    place = np.arange(n) - first[words.row]
    whole = place <= np.maximum(count[words.row] - width, 0)
    row, value = words.row[whole], mix(rolled[whole])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(row[new], minlength=len(texts))


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE,
                  values: int = BANDS * BAND_VALUES, step: int = STEP) -> list[tuple[int, int]]:
    """(n, m): after n compared values, a pair with fewer than m equal ones is dropped.

    With a uniform prior the similarity has a beta posterior, whose tail is a
    binomial sum.
    """
    found = []
    for n in range(step, values + 1, step):
        tail, m = 0.0, 0
        while m <= n:
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                break
            m += 1
        found.append((n, m))
    return found


def _sign(batches):
    scale, shift = _hash_functions(BANDS * BAND_VALUES)
    band = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(99))
    for batch in batches:
        for first, part in pieces(no_nulls(batch.column("text"))):
            sets, count = shingle_sets(part)
            full = np.flatnonzero(count)
            starts = (np.cumsum(count) - count)[full]
            short = (sets >> np.uint64(32)).astype(np.uint32)
            signature = np.empty((len(full), len(scale)), np.uint32)
            if len(full):
                for i in range(len(scale)):
                    signature[:, i] = np.minimum.reduceat(short * scale[i] + shift[i], starts)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for i in range(BAND_VALUES):
                keys = mix(keys + signature[:, i::BAND_VALUES] + band)
            sums = np.add.reduceat(mix(sets), starts) if len(full) else sets
            xors = np.bitwise_xor.reduceat(sets, starts) if len(full) else sets
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(full + first)), pa.array(sums.view(np.int64)),
                pa.array(xors.view(np.int64)),
                pa.array(list(map(bytes, (signature >> np.uint32(16)).astype(np.uint16))), pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS),
                                         pa.array(keys.view(np.int64).ravel()))],
                ["id", "sum", "xor", "signature", "bands"])


def whole_groups(batches, keys: list[str]):
    """Regroup batches sorted by ``keys`` so that no group is cut: (table, group starts)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = _starts(batch, keys)
        if held:
            last = held[-1].slice(held[-1].num_rows - 1)
            if all(last.column(k)[0] == batch.column(k)[0] for k in keys) and len(new) == 1:
                held.append(batch)
                continue
            same = all(last.column(k)[0] == batch.column(k)[0] for k in keys)
            cut = int(new[1]) if same else 0
            if cut:
                held.append(batch.slice(0, cut))
            yield _joined(held, keys)
            batch, new = batch.slice(cut), new[int(same):] - cut
        if len(new) > 1:
            yield _joined([batch.slice(0, int(new[-1]))], keys)
        held = [batch.slice(int(new[-1]))]
    if held:
        yield _joined(held, keys)


def _starts(batch, keys: list[str]) -> np.ndarray:
    new = np.zeros(batch.num_rows, bool)
    new[0] = True
    for k in keys:
        values = np.asarray(batch.column(k))
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _joined(parts: list[pa.RecordBatch], keys: list[str]):
    table = pa.Table.from_batches(parts).combine_chunks()
    return table, np.append(_starts(table, keys), table.num_rows)


def tree(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of n nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _pairs(part: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to compare in a block: within one part, or between two."""
    if low == high:
        return np.triu_indices(len(part), 1)
    a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
    return np.repeat(a, len(b)), np.tile(b, len(a))


_KEYS = ["key", "low", "high"]


def _prune(batches):
    limits = least_matches()
    for table, edges in whole_groups(batches, _KEYS):
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(table.num_rows, -1)
        part, low, high = (np.asarray(table[c]) for c in ("part", "low", "high"))
        members, roots = [], []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            left, right = _pairs(part[a:b], low[a], high[a])
            rows, equal, done = signatures[a:b], 0, 0
            for n, least in limits:
                equal = equal + (rows[left, done:n] == rows[right, done:n]).sum(1)
                alive = equal >= least
                left, right, equal, done = left[alive], right[alive], equal[alive], n
                if not len(left):
                    break
            if len(left):
                root = tree(b - a, left, right)
                joined = np.flatnonzero(root != np.arange(b - a))
                members.append(a + joined)
                roots.append(a + root[joined])
        if members:
            yield pa.RecordBatch.from_arrays([
                table["node"].take(pa.array(np.concatenate(x))).combine_chunks() for x in (members, roots)],
                ["a", "b"])


def overlaps(sets: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sizes of the pairwise intersections of sets, by products of membership tables."""
    order = np.argsort(sets, kind="stable")
    owner = np.repeat(np.arange(len(count)), count)[order]
    ordered = sets[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    total = np.zeros((len(count), len(count)), np.float32)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        table = np.zeros((len(count), width), np.float32)
        table[owner[a:b], column[a:b] - k * width] = 1
        total += table @ table.T
    return total


def _verify(threshold: float):
    def run(batches):
        for table, edges in whole_groups(batches, _KEYS):
            part, low, high, copies = (np.asarray(table[c]) for c in ("part", "low", "high", "copies"))
            texts = no_nulls(table["text"])
            links = np.zeros(table.num_rows, np.int64)
            roots = np.arange(table.num_rows)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                found = [shingle_sets(p) for _, p in pieces(texts.slice(a, b - a))]
                count = np.concatenate([c for _, c in found])
                common = overlaps(np.concatenate([s for s, _ in found]), count)
                left, right = _pairs(part[a:b], low[a], high[a])
                both = common[left, right].astype(np.float64)
                alike = both >= threshold * (count[left] + count[right] - both) - 1e-9
                left, right = left[alike], right[alike]
                np.add.at(links, a + left, copies[a + right])
                np.add.at(links, a + right, copies[a + left])
                roots[a:b] = a + tree(b - a, left, right)
            yield pa.RecordBatch.from_arrays([
                table["node"].combine_chunks(), table["node"].take(pa.array(roots)).combine_chunks(),
                pa.array(links)], ["a", "b", "links"])
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each ``key`` into blocks that are compared by one task each."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(sizes, "key").withColumn("parts", parts) \
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("n", "parts", "other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with ``class_id`` and ``n_links``.

    Two texts are linked when the Jaccard similarity of their sets of five-word
    shingles (case of A-Z ignored) is at least ``threshold``, which must be 0.8
    or more. A class holds everything that links connect; its id is its
    smallest document id. ``n_links`` counts the linked documents, copies
    included. Texts without words, also null ones, have no links; rows with a
    null id get a null class. Rows that share an id count as one document per
    distinct text.
    """
    if threshold < THRESHOLD:
        raise ValueError("the bands are laid out for thresholds of 0.8 and more")
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = table.schema["id"].dataType.simpleString()
    named = table.filter("id is not null")
    signed = materialize(named.mapInArrow(
        _sign, f"id {kind}, sum long, xor long, signature binary, bands array<long>"), "signatures")
    sets = materialize(signed.groupBy("sum", "xor").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "shingle-sets")

    meeting = _blocks(sets.select(F.explode("bands").alias("key"), "node"))
    candidates = (meeting.join(sets.select("node", "signature"), "node")
                  .repartition(*_KEYS).sortWithinPartitions(*_KEYS)
                  .mapInArrow(_prune, f"a {kind}, b {kind}"))
    groups = components(candidates)

    members = _blocks(groups.withColumnRenamed("root", "key")) \
        .join(sets.select("node", "copies"), "node")
    compared = (members.join(named.withColumnRenamed("id", "node"), "node")
                .repartition(*_KEYS).sortWithinPartitions(*_KEYS)
                .mapInArrow(_verify(threshold), f"a {kind}, b {kind}, links long"))
    compared = materialize(compared, "links")
    classes = components(compared)
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (sets.select("sum", "xor", "node", "copies").join(classes, "node", "left").join(links, "node", "left")
             .select("sum", "xor", F.coalesce("root", "node").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("id", "sum", "xor").join(known, ["sum", "xor"]).select("id", "class_id", "n_links")
    bare = (table.filter("id is null or text is null or not text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
            .select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    return found.unionByName(bare).withColumnRenamed("id", id_col)


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each class, with all columns; null ids come last.

    Documents are told apart by id and text together, so ids may be null or
    shared. Rows that repeat both stay once.
    """
    keyed = as_rows(docs, key=F.xxhash64(F.col(id_col), whole_text(text_col)), id=F.col(id_col), text=F.col(text_col))
    classes = near_duplicates(keyed.select("key", "text"), "key", "text", **options).select("key", "class_id")
    named = keyed.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key", "n")).alias("first")
    stay = materialize(classes.distinct().join(named, "key").groupBy("class_id").agg(first)
                       .select("first.key", F.col("first.n").alias("repeats")), "kept-texts")
    found = keyed.select("row", "key").join(stay, "key")
    once, repeated = found.filter("repeats = 1"), found.filter("repeats > 1")
    return once.unionByName(repeated.dropDuplicates(["key"])).select("row.*")
