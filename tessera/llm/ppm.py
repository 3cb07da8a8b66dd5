"""Language-model scores by prediction by partial matching (PPM) over bytes.

A trie of byte contexts is counted over all training texts. A byte is predicted
from the longest context that the trie knows; if it never followed there, the
model escapes to the next shorter context, whose bytes already ruled out are
excluded. A text is the sequence of its lower-cased words: contexts reach back
to the space before a word, so each distinct word's code length is computed once.
Words that a text has already used become likelier in the rest of it.

The trie is whole and spread over the tasks by the last bytes of its contexts.
Each distinct pair of a context and the byte after it is scored where its part
of the trie is; words add up these scores, and texts those of their words. The
scores of frequent pairs and words are broadcast, those of the others joined.
"""

from __future__ import annotations

from copy import copy
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import whole_groups
from tessera.llm.scratch import materialize
from tessera.llm.tokens import Words, find_words, no_nulls, pieces, ranges

MAX_ORDER = 7
# Shorter contexts are known to every task; longer ones are dealt out by so many last bytes.
SHARED_ORDER = 3
# Words and contexts above one part in this of all travel to the tasks; rarer ones are joined.
WORD_SHARE = 1 << 19
CONTEXT_SHARE = 1 << 21
# Contexts that a task scores at a time.
CHUNK = 300_000
# Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 1_000_000
HELD_CONTEXTS = 1_000_000
# How far a document's own earlier words count: the weight that the trie keeps at first,
# and the part of each distinct word's count that goes back to the trie.
ADAPTATION = 50.0
DISCOUNT = 0.9
_SPACE = 32


def _spell(words: Words, chosen: np.ndarray) -> pa.Array:
    """The bytes of some words as a binary column."""
    start, length = words.start[chosen], (words.end - words.start)[chosen]
    data = words.data[ranges(start, length)]
    offsets = np.append(0, np.cumsum(length)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(chosen), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _count_words(batches):
    """How often each word occurs in texts to learn from (``count``) and in all (``uses``)."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        table = pa.concat_tables(held)
        hashes, first, back = np.unique(np.asarray(table["hash"]), return_index=True, return_inverse=True)
        count, uses = (np.bincount(back, np.asarray(table[c]), len(hashes)).astype(np.int64) for c in ("count", "uses"))
        return pa.table({"hash": hashes, "word": table["word"].take(pa.array(first)), "count": count, "uses": uses})

    for batch in batches:
        learned = np.asarray(batch.column("learned")).astype(np.int64)
        for start, part in pieces(no_nulls(batch.column("text"))):
            words = find_words(part)
            hashes, first, back, uses = np.unique(
                words.hash, return_index=True, return_inverse=True, return_counts=True)
            count = np.bincount(back, learned[start + words.row], len(hashes)).astype(np.int64)
            held.append(pa.table({"hash": hashes.view(np.int64), "word": _spell(words, first),
                                  "count": count, "uses": uses}))
            if sum(t.num_rows for t in held) > 2 * HELD_WORDS:
                held = [merged()]
                if held[0].num_rows > HELD_WORDS:
                    yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from merged().combine_chunks().to_batches()


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def _contexts(word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What PPM predicts of each word: (word, context and symbol).

    A word is a space, its bytes and a space; the first space is given. The
    empty word, which no text has, is the end of a text. The symbol is the
    lowest byte, and the bytes before it follow from near to far.
    """
    offsets = np.frombuffer(word.buffers()[1], np.int32)[word.offset:word.offset + len(word) + 1].astype(np.int64)
    length = np.diff(offsets)
    data = np.frombuffer(word.buffers()[2] or b"", np.uint8)
    starts = np.cumsum(length + 2) - (length + 2)
    line = np.full(int((length + 2).sum()), _SPACE, np.uint64)
    line[ranges(starts + 1, length)] = data[offsets[0]:offsets[-1]]
    at = ranges(starts + 1, length + 1)
    owner = np.repeat(np.arange(len(word)), length + 1)
    known = at - starts[owner]
    entry = line[at]
    for k in range(1, MAX_ORDER + 1):
        entry |= np.where(known >= k, line[np.maximum(at - k, 0)], np.uint64(0)) << np.uint64(8 * k)
    return owner, entry


def _depths(entry: np.ndarray) -> np.ndarray:
    """Number of bytes in each context: up to the space before the word, which has no other."""
    depth = np.full(len(entry), MAX_ORDER)
    for k in range(MAX_ORDER - 1, 0, -1):
        depth[entry >> np.uint64(8 * k) & np.uint64(255) == _SPACE] = k
    return depth


def _followers(entry: np.ndarray, depth: np.ndarray, count: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of k bytes with their next symbol, and how often they were learned."""
    usable = (depth >= k) & (count > 0)
    keys, back = np.unique(entry[usable] & _mask(k + 1), return_inverse=True)
    return keys, np.bincount(back, count[usable], len(keys)).astype(np.int64)


def _expand(batches, orders: int = MAX_ORDER + 1):
    for batch in batches:
        owner, entry = _contexts(batch.column("word"))
        depth, weight = _depths(entry), np.asarray(batch.column("count"))[owner]
        for k in range(orders):
            keys, count = _followers(entry, depth, weight, k)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(keys), k, np.int32)), pa.array((keys >> np.uint64(8)).astype(np.int64)),
                pa.array((keys & np.uint64(255)).astype(np.int32)), pa.array(count)],
                ["depth", "context", "symbol", "count"])


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct entries with the sums of their counts and uses."""
    entry, count, uses = (np.concatenate(x) for x in zip(*parts))
    keys, back = np.unique(entry, return_inverse=True)
    return keys, *(np.bincount(back, x, len(keys)).astype(np.int64) for x in (count, uses))


def _used_contexts(batches):
    """Distinct entries of the words: how often learned, and in how many words."""
    def packed(entry, count, uses):
        group = (entry >> np.uint64(8) & _mask(SHARED_ORDER)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (group, entry.view(np.int64), count, uses)],
                                          ["group", "entry", "count", "uses"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        owner, entry = _contexts(batch.column("word"))
        held.append((entry, np.asarray(batch.column("count"))[owner], np.ones(len(entry), np.int64)))
        if sum(len(x[0]) for x in held) > 2 * HELD_CONTEXTS:
            held = [_summed(held)]
            if len(held[0][0]) > HELD_CONTEXTS:
                yield packed(*held.pop())
    if held:
        yield packed(*_summed(held))


class Trie:
    """Contexts with what follows them, as sorted arrays per order."""

    def __init__(self, table: pa.Table):
        """``table``: depth, context, symbol, count."""
        depth, context, symbol, count = (
            np.asarray(table[c]).astype(np.int64) for c in ("depth", "context", "symbol", "count"))
        key = context.astype(np.uint64) << np.uint64(8) | symbol.astype(np.uint64)
        self.keys, self.counts, self.nodes, self.first, self.later = [], [], [], [], []
        for k in range(MAX_ORDER + 1):
            order = np.argsort(key[depth == k])
            self._add(key[depth == k][order], count[depth == k][order])
        self.unseen = 256 - len(self.keys[0])

    def grown(self, entry: np.ndarray, depth: np.ndarray, count: np.ndarray) -> Trie:
        """This trie's short contexts with the long ones of some entries."""
        trie = copy(self)
        for name in ("keys", "counts", "nodes", "first", "later"):
            setattr(trie, name, getattr(self, name)[:SHARED_ORDER])
        for k in range(SHARED_ORDER, MAX_ORDER + 1):
            trie._add(*_followers(entry, depth, count, k))
        return trie

    def _add(self, key: np.ndarray, count: np.ndarray) -> None:
        """Add the next order, sorted by key."""
        k = len(self.keys)
        nodes, begin, distinct = np.unique(key >> np.uint64(8), return_index=True, return_counts=True)
        kept = np.add.reduceat(count, begin) if len(nodes) else count
        self.keys.append(key)
        self.counts.append(count)
        self.nodes.append(nodes)
        # (all, escape) weights when a prediction starts here, and in the next shorter
        # context after an escape from here, without the symbols that are known here.
        self.first.append((kept + distinct, distinct))
        if k and len(nodes):
            suffix = np.searchsorted(self.nodes[k - 1], nodes & _mask(k - 1))
            known = self.counts[k - 1][np.searchsorted(self.keys[k - 1], key & _mask(k))]
            whole, away = self.first[k - 1]
            self.later.append((whole[suffix] - np.add.reduceat(known, begin) - distinct, away[suffix] - distinct))
        else:
            self.later.append((np.empty(0), np.empty(0)))

    def scores(self, entry: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """log10 probability of each entry's symbol after its context."""
        scores = np.zeros(len(entry))
        open_ = np.arange(len(entry))
        before = np.full(len(entry), -1)
        for k in range(MAX_ORDER, -1, -1):
            i = open_[depth[open_] >= k]
            if not len(self.nodes[k]) or not len(i):
                continue
            key = entry[i] & _mask(k + 1)
            context = key >> np.uint64(8)
            node = np.minimum(np.searchsorted(self.nodes[k], context), len(self.nodes[k]) - 1)
            there = self.nodes[k][node] == context
            i, key, node = i[there], key[there], node[there]
            whole, away = (x[node].astype(float) for x in self.first[k])
            escaped = before[i] >= 0
            if escaped.any():
                whole[escaped], away[escaped] = (x[before[i[escaped]]] for x in self.later[k + 1])
            place = np.minimum(np.searchsorted(self.keys[k], key), len(self.keys[k]) - 1)
            found = self.keys[k][place] == key
            weight = np.where(found, self.counts[k][place], away)
            sure = whole <= 0  # every known symbol is excluded: the escape is certain
            scores[i] += np.where(sure, 0.0, np.log10(np.where(sure, 1.0, weight) / np.where(sure, 1.0, whole)))
            before[i] = node
            done = np.zeros(len(entry), bool)
            done[i[found]] = True
            open_ = open_[~done[open_]]
        scores[open_] -= log10(max(self.unseen, 1))
        return scores

    def word_scores(self, word: pa.Array) -> np.ndarray:
        """log10 probability of each word, its closing space included."""
        owner, entry = _contexts(word)
        return np.bincount(owner, self.scores(entry, _depths(entry)), len(word))


def _score_contexts(shared):
    def scored(parts):
        entry, count, uses = _summed([(np.asarray(t["entry"]).view(np.uint64), np.asarray(t["count"]),
                                       np.asarray(t["uses"])) for t in parts])
        depth = _depths(entry)
        score = shared.value.grown(entry, depth, count).scores(entry, depth)
        return pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(uses), pa.array(score)],
                                          ["entry", "uses", "score"])

    def run(batches):
        held: list[pa.Table] = []
        for table, _ in whole_groups(batches, ["group"]):
            held.append(table)
            if sum(t.num_rows for t in held) >= CHUNK:
                yield scored(held)
                held = []
        if held:
            yield scored(held)
    return run


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def _add_frequent(shared):
    """Sum the scores of each word's frequent contexts, and list the others."""
    def run(batches):
        entries, scores = shared.value
        for batch in batches:
            owner, entry = _contexts(batch.column("word"))
            place, there = _find(entries, entry)
            rest = np.bincount(owner[~there], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("hash"), batch.column("count"), batch.column("uses"),
                pa.array(np.bincount(owner[there], scores[place[there]], batch.num_rows).astype(float)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rest)).astype(np.int32)),
                                         pa.array(entry[~there].view(np.int64)))],
                ["hash", "count", "uses", "score", "rest"])
    return run


def _history(words: Words, kind: np.ndarray, n_texts: int) -> tuple[np.ndarray, ...]:
    """For each word how often its text had it before, how many words and how many distinct
    ones came before it; for each text its number of distinct words.

    ``kind`` numbers the distinct words.
    """
    length = np.bincount(words.row, minlength=n_texts)
    first = np.cumsum(length) - length
    order = np.lexsort((kind, words.row))
    same = np.zeros(len(kind), bool)
    same[1:] = (kind[order][1:] == kind[order][:-1]) & (words.row[order][1:] == words.row[order][:-1])
    at = np.arange(len(kind))
    seen = np.empty(len(kind), np.int64)
    seen[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    new = np.append(0, np.cumsum(seen == 0))
    return seen, at - first[words.row], new[:-1] - new[first[words.row]], new[first + length] - new[first]


def _score(shared):
    """Scores of the texts' frequent words and ends; the other words are listed.

    Words seen earlier in a text become likelier. After i words, d of them
    distinct and n of them this one, its probability is
    (n - D + (A + D d) p) / (i + A), without n - D if it is new; p comes from
    the trie, A is ``ADAPTATION`` and D ``DISCOUNT``.
    """
    def run(batches):
        common, counts, scores, end = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, part in pieces(no_nulls(batch.column("text"))):
                words = find_words(part)
                n = len(part)
                hashes, back = np.unique(words.hash, return_inverse=True)
                place, there = (x[back] for x in _find(common, hashes))
                seen, before, distinct, all_distinct = _history(words, back, n)
                row, place, rare = words.row[there], place[there], ~there
                fresh = scores[place] + np.log10(ADAPTATION + DISCOUNT * distinct[there])
                again = seen[there]
                weight = np.where(again > 0, np.log10(np.maximum(again, 1) - DISCOUNT + 10.0 ** fresh), fresh)
                length = np.bincount(words.row, minlength=n)
                last = end + np.log10(ADAPTATION + DISCOUNT * all_distinct) - np.log10(length + ADAPTATION)
                listed = pa.StructArray.from_arrays([
                    pa.array(words.hash[rare].view(np.int64)), pa.array(seen[rare].astype(np.int32)),
                    pa.array(distinct[rare].astype(np.int32))], ["hash", "seen", "distinct"])
                ends = np.append(0, np.cumsum(np.bincount(words.row[rare], minlength=n))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(n)), batch.column("id").slice(first, n), pa.array(length + 1),
                    pa.array(np.bincount(row, counts[place] > 0, n).astype(np.int64)),
                    pa.array(np.bincount(row, np.log10(counts[place] + 1.0), n).astype(float)),
                    pa.array(np.bincount(row, weight, n) - np.bincount(words.row, np.log10(before + ADAPTATION), n) + last),
                    pa.ListArray.from_arrays(pa.array(ends), listed)],
                    ["number", "id", "n_tokens", "n_common", "common_sum", "score", "rare"])
                number += n
    return run


def _sorted_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The columns as arrays, ordered by the first one, which is unsigned."""
    key, *rest = (np.asarray(c) for c in table.columns)
    order = np.argsort(key.view(np.uint64))
    return key.view(np.uint64)[order], *(x[order] for x in rest)


def _word_scores(vocabulary: DataFrame, trie) -> DataFrame:
    """Every word's hash, ``count``, ``uses`` and ``score`` under the whole trie."""
    contexts = materialize(
        vocabulary.select("word", "count").mapInArrow(_used_contexts, "group int, entry long, count long, uses long")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_score_contexts(trie), "entry long, uses long, score double"), "context-scores")
    uses = contexts.agg(F.sum("uses")).first()[0] or 0
    frequent = vocabulary.sparkSession.sparkContext.broadcast(_sorted_arrays(
        contexts.filter(F.col("uses") * CONTEXT_SHARE >= uses).select("entry", "score").toArrow()))
    parts = vocabulary.mapInArrow(_add_frequent(frequent),
                                  "hash long, count long, uses long, score double, rest array<long>")
    none = F.lit(0).cast("long")
    rest = (parts.select("hash", F.explode("rest").alias("entry")).join(contexts.select("entry", "score"), "entry")
            .select("hash", none.alias("count"), none.alias("uses"), "score"))
    return materialize(parts.drop("rest").unionByName(rest).groupBy("hash").agg(
        *[F.sum(c).alias(c) for c in ("count", "uses", "score")]), "word-scores")


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``score``, the PPM model's log10 probability of the text.

    ``learn`` is a SQL condition on ``docs`` that picks the training rows; null
    counts as false. For comparison, ``base_score`` is that of a word model with
    one added to each count; with it come ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training) and ``train_tokens``. Null texts are
    empty, and an empty text is just its end. Without training rows all bytes
    are equally likely.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string").alias("text")
    learned = F.coalesce(F.expr(learn).cast("boolean"), F.lit(False)).alias("learned")
    words = docs.select(text, learned).mapInArrow(_count_words, "hash long, word binary, count long, uses long")
    vocabulary = materialize(words.groupBy("hash").agg(
        F.first("word").alias("word"), F.sum("count").alias("count"), F.sum("uses").alias("uses")), "vocabulary")
    n_texts = docs.filter(learn).count()
    n, distinct, uses = vocabulary.agg(*[
        F.coalesce(x, F.lit(0)) for x in (F.sum("count"), F.count_if(F.col("count") > 0), F.sum("uses"))]).first()
    n, distinct = n + n_texts, distinct + (n_texts > 0)

    ends = spark.range(1 if n_texts else 0).select(F.lit(b"").alias("word"), F.lit(n_texts).cast("long").alias("count"))
    # Contexts of so few bytes are bounded in number, whatever the texts.
    short = (vocabulary.filter("count > 0").select("word", "count").unionByName(ends)
             .mapInArrow(lambda b: _expand(b, SHARED_ORDER), "depth int, context long, symbol int, count long")
             .groupBy("depth", "context", "symbol").agg(F.sum("count").alias("count")))
    trie = Trie(short.toArrow())
    known = _word_scores(vocabulary, spark.sparkContext.broadcast(trie))
    common = known.filter(F.col("uses") * WORD_SHARE >= uses).select("hash", "count", "score").toArrow()
    end = trie.word_scores(pa.array([b""], pa.binary()))[0]
    shared = spark.sparkContext.broadcast((*_sorted_arrays(common), end))

    table = docs.select(F.col(id_col).alias("id"), text)
    kind = table.schema["id"].dataType.simpleString()
    scored = materialize(table.mapInArrow(_score(shared), (
        f"number long, id {kind}, n_tokens long, n_common long, common_sum double, score double, "
        "rare array<struct<hash:long,seen:int,distinct:int>>")), "scores")
    fresh = F.col("score") + F.log10(ADAPTATION + DISCOUNT * F.col("distinct"))
    weight = F.when(F.col("seen") == 0, fresh).otherwise(F.log10(F.col("seen") - DISCOUNT + F.pow(F.lit(10.0), fresh)))
    rare = (scored.select("number", F.inline("rare")).join(known.select("hash", "count", "score"), "hash")
            .groupBy("number").agg(F.count_if(F.col("count") > 0).alias("n_rare"),
                                   F.sum(F.log10(F.col("count") + 1.0)).alias("rare_sum"), F.sum(weight).alias("rare_score")))
    end_sum, all_tokens = log10(n_texts + 1.0), log10(n + distinct + 1.0)
    return (scored.drop("rare").join(rare, "number", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end_sum
         - F.col("n_tokens") * all_tokens).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
