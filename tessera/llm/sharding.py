"""Shards of nearly equal bytes from a k-d tree over document metadata.

All documents start in one node. A node that must give several shards is cut at
a weighted median of the metadata dimension in which it is widest, so each
side gets its share of the bytes, until every leaf is one shard. Documents of a
shard are therefore alike in language, source or length.

Medians come from histograms that all tasks sum together and that zoom in on the
cut; the driver sees only bin totals. Equal texts always share a shard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import materialize, running_sums, whole_text

# A coordinate has this many bits of metadata, then bits of a text hash that split ties.
VALUE_BITS, TIE_BITS = 16, 24
BINS = 4096
# A cut may miss its share of a node's bytes by this part of it.
TOLERANCE = 0.0005
DIMENSIONS = ("lang", "source", "length")


@dataclass
class _Node:
    first: int
    shards: int
    low: int = 0
    high: int = 1 << (VALUE_BITS + TIE_BITS)
    axis: int = 0
    before: int = 0
    goal: float = 0.0
    done: bool = False
    span: list = field(default_factory=list)


def _coordinates(points: DataFrame) -> DataFrame:
    tie = F.shiftrightunsigned(F.xxhash64("crc", "size"), 64 - TIE_BITS)
    values = {"lang": F.pmod(F.crc32(F.coalesce("lang", F.lit(""))), F.lit(1 << VALUE_BITS)),
              "source": F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(1 << VALUE_BITS)),
              "length": F.least(F.floor(F.log2(F.col("size").cast("double")) * 1500), F.lit((1 << VALUE_BITS) - 1))}
    return points.select("crc", "size", "bytes", *[
        (F.shiftleft(values[d].cast("long"), TIE_BITS) + tie).alias(f"x{i}") for i, d in enumerate(DIMENSIONS)])


def _by_node(nodes: list[_Node], value) -> Column:
    """A value per node as an expression on the column ``node``: an array looked up by place."""
    return F.element_at(F.array(*[F.lit(value(n)) for n in nodes]), F.col("at") + 1)


def _cut(points: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Split every node in two; returns the points with their new node."""
    places = F.create_map(*[F.lit(v) for i, n in enumerate(nodes) for v in (n.first, i)])
    inside = points.withColumn("at", places[F.col("node")]).filter("at is not null")
    widest = {r["at"]: r for r in inside.groupBy("at").agg(
        F.sum("bytes").alias("bytes"),
        *[f(f"x{i}").alias(f"{name}{i}") for i in range(len(DIMENSIONS)) for name, f in (("min", F.min), ("max", F.max))]
    ).collect()}
    for i, n in enumerate(nodes):
        r = widest.get(i)
        if r is None:
            n.done = True
            continue
        # Hashed names fill their range; lengths do not, so they are measured against a typical one.
        spans = [(r[f"max{d}"] - r[f"min{d}"]) * (4 if DIMENSIONS[d] == "length" else 1) for d in range(len(DIMENSIONS))]
        n.axis = max(range(len(spans)), key=spans.__getitem__)
        n.low, n.high = r[f"min{n.axis}"], r[f"max{n.axis}"] + 1
        n.goal = r["bytes"] * (n.shards // 2) / n.shards
        n.span = [r["bytes"]]
    coordinate = F.element_at(F.array(*[F.col(f"x{i}") for i in range(len(DIMENSIONS))]), _by_node(nodes, lambda n: n.axis) + 1)
    inside = inside.withColumn("x", coordinate)
    while not all(n.done for n in nodes):
        width = _by_node(nodes, lambda n: max(1, -(-(n.high - n.low) // BINS)))
        low, high = _by_node(nodes, lambda n: n.low), _by_node(nodes, lambda n: n.high if not n.done else n.low)
        bins = (inside.filter((F.col("x") >= low) & (F.col("x") < high))
                .groupBy("at", F.floor((F.col("x") - low) / width).alias("bin"))
                .agg(F.sum("bytes").alias("bytes")).collect())
        for i, n in enumerate(nodes):
            if n.done:
                continue
            size = max(1, -(-(n.high - n.low) // BINS))
            start = n.low
            for b, held in sorted((r["bin"], r["bytes"]) for r in bins if r["at"] == i):
                if n.before + held >= n.goal:
                    n.low, n.high = start + b * size, start + (b + 1) * size
                    # The cut goes to the nearer side of the bin once that is close enough.
                    if size == 1 or held <= TOLERANCE * n.span[0]:
                        n.done = True
                        n.low = n.high if n.before + held - n.goal < n.goal - n.before else n.low
                    break
                n.before += held
    right = F.col("x") >= _by_node(nodes, lambda n: n.low)
    moved = inside.withColumn("node", F.col("node") + F.when(right, _by_node(nodes, lambda n: n.shards // 2)).otherwise(0))
    rest = points.filter(places[F.col("node")].isNull())
    return moved.select(points.columns).unionByName(rest)


def assign_shards(docs: DataFrame, shards: int | None = 16, target_bytes: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """One row per document: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give the number of ``shards`` or the ``target_bytes`` of one. The size is
    the text's UTF-8 bytes plus one; null texts are empty, null languages and
    sources count as empty names. ``slot`` numbers a shard's documents from 0
    without gaps. A text whose copies exceed the size of a shard stays whole.
    """
    text = whole_text(text_col)
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc")), "shard-documents")
    points = _coordinates(rows.groupBy("crc", "size").agg(
        F.min("lang").alias("lang"), F.min("source").alias("source"), F.sum("size").alias("bytes")))
    points = materialize(points.withColumn("node", F.lit(0)), "shard-points")
    if target_bytes:
        shards = max(1, -(-(points.agg(F.sum("bytes")).first()[0] or 0) // target_bytes))
    nodes = [_Node(0, shards)]
    while nodes := [n for n in nodes if n.shards > 1]:
        points = materialize(_cut(points, nodes), "shard-points")
        nodes = [half for n in nodes for half in (
            _Node(n.first, n.shards // 2), _Node(n.first + n.shards // 2, n.shards - n.shards // 2))]
    placed = (rows.join(points.select("crc", "size", F.col("node").alias("shard")), ["crc", "size"])
              .select("id", "size", "crc", "shard", F.xxhash64("id", F.lit(5)).alias("draw")))
    return running_sums(placed, ["shard"], ["draw"], {"slot": F.lit(1).cast("long")}).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")
