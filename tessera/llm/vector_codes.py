"""Short codes for vectors: product quantisation with exact integer k-means.

Vectors are scaled to integers and cut into equal parts, and each part is coded
by the number of its nearest codebook entry. The vectors are kept in chunks.
Within a chunk, the vectors of each part are sorted along a Hilbert curve and
cut into flat blocks, which store the smallest and largest value in each
dimension and the sums. In every round, the distances between a block's box and
the entries leave a short list of entries that can be nearest to any of its
points. A block with one such entry is assigned as a whole by its sums; the
others are compared point by point, with integers only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import materialize
from tessera.llm.vectors import as_matrix, fits_double, is_complete, scaled

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Points of a block.
BLOCK = 32

_CHUNK = "rows array<struct<{kept}>>, points binary, places binary, boxes binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of points along a Hilbert curve through their bounding box.

    The curve has 64 bits in all; beyond 64 dimensions only the first 64 count.
    """
    points = points[:, :64]
    n, width = points.shape
    if not n or not width:
        return np.zeros(n, np.uint64)
    bits = min(64 // width, 16)
    low = points.min(0)
    span = np.maximum(points.max(0) - low + 1, 1)
    x = ((points - low) * (1 << bits) // span).astype(np.uint64).T.copy()
    # From the highest bit down, undo the turns and mirrorings of the sub-cubes.
    for level in range(bits - 1, 0, -1):
        bit = np.uint64(1 << level)
        rest = bit - np.uint64(1)
        for i in range(width):
            mirrored = (x[i] & bit) != 0
            swap = np.where(mirrored, np.uint64(0), (x[0] ^ x[i]) & rest)
            x[0] = np.where(mirrored, x[0] ^ rest, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, width):
        x[i] ^= x[i - 1]
    turn = np.zeros(n, np.uint64)
    for level in range(bits - 1, 0, -1):
        bit = np.uint64(1 << level)
        turn ^= np.where((x[-1] & bit) != 0, bit - np.uint64(1), np.uint64(0))
    x ^= turn
    key = np.zeros(n, np.uint64)
    for level in range(bits - 1, -1, -1):
        for i in range(width):
            key = key << np.uint64(1) | (x[i] >> np.uint64(level) & np.uint64(1))
    return key


def _in_blocks(matrix: np.ndarray, parts: int) -> list[bytes]:
    """Points by part in Hilbert order, their places in the chunk, and the boxes and sums of blocks."""
    n, width = len(matrix), matrix.shape[1] // parts
    starts = np.arange(0, n, BLOCK)
    points, places, boxes, sums = [], [], [], []
    for p in range(parts):
        own = matrix[:, p * width:(p + 1) * width]
        order = np.argsort(hilbert_keys(own), kind="stable")
        own = own[order]
        points.append(own)
        places.append(order)
        boxes.append([np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts)])
        sums.append(np.add.reduceat(own, starts))
    kinds = (np.int32, np.int32, np.int32, np.int64)
    return [np.array(x, kind).tobytes() for x, kind in zip((points, places, boxes, sums), kinds)]


def _chunks(width: int, parts: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            stored = _in_blocks(as_matrix(batch.column("vector"), width), parts)
            rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
            yield pa.RecordBatch.from_arrays([rows, *[pa.array([x], pa.binary()) for x in stored]],
                                             ["rows", "points", "places", "boxes", "sums"])
    return run


def _read(batches, width: int, parts: int):
    """Each chunk as (its rows, per part: points, places, boxes, sums)."""
    width //= parts
    for batch in batches:
        for i in range(batch.num_rows):
            points, places, boxes, sums = (batch.column(c)[i].as_buffer()
                                           for c in ("points", "places", "boxes", "sums"))
            yield batch.column("rows").slice(i, 1).flatten(), list(zip(
                np.frombuffer(points, np.int32).reshape(parts, -1, width).astype(np.int64),
                np.frombuffer(places, np.int32).reshape(parts, -1),
                np.frombuffer(boxes, np.int32).reshape(parts, 2, -1, width).astype(np.int64),
                np.frombuffer(sums, np.int64).reshape(parts, -1, width)))


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point inside it.

    An entry is out if another one is nearer to the farthest corner than this
    one is to the nearest point of the box.
    """
    low, high = low[:, None], high[:, None]
    near = np.maximum(np.maximum(low - book, book - high), 0)
    far = np.maximum(high - book, book - low)
    return (near * near).sum(-1) <= (far * far).sum(-1).min(1, keepdims=True)


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    largest = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0))
    if fits_double(2 * largest, points.shape[1]):
        points, book = points.astype(np.float64), book.astype(np.float64)
    return (points * points).sum(1)[:, None] - 2 * (points @ book.T) + (book * book).sum(1)


def nearest_entries(points: np.ndarray, boxes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower one, and which blocks were settled as a whole."""
    lists = short_lists(boxes[0], boxes[1], book)
    settled = lists.sum(1) == 1
    found = np.repeat(lists.argmax(1), BLOCK)[:len(points)]
    for b in np.flatnonzero(~settled):
        at = slice(b * BLOCK, (b + 1) * BLOCK)
        entries = np.flatnonzero(lists[b])
        found[at] = entries[_squares(points[at], book[entries]).argmin(1)]
    return found, settled


def _sum_up(books: np.ndarray, width: int):
    """Sums and numbers of the points nearest to each entry, one row per part and entry for a task."""
    parts, size = books.shape[:2]

    def run(batches):
        count = np.zeros((parts, size), np.int64)
        total = np.zeros((parts, size, width // parts), np.int64)
        for _, chunk in _read(batches, width, parts):
            for p, (points, _, boxes, sums) in enumerate(chunk):
                found, settled = nearest_entries(points, boxes, books[p])
                count[p] += np.bincount(found, minlength=size)
                whole = found[::BLOCK][settled]
                np.add.at(total[p], whole, sums[settled])
                single = ~np.repeat(settled, BLOCK)[:len(points)]
                np.add.at(total[p], found[single], points[single])
        p, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (p, entry, count[p, entry], *total[p, entry].T)],
            ["part", "entry", "n", *[f"s{i}" for i in range(width // parts)]])
    return run


def _code(books: np.ndarray, width: int):
    parts = len(books)

    def run(batches):
        for rows, chunk in _read(batches, width, parts):
            codes = np.empty((len(rows), parts), np.int32)
            error = np.zeros(len(rows), np.int64)
            for p, (points, places, boxes, _) in enumerate(chunk):
                found, _ = nearest_entries(points, boxes, books[p])
                codes[places, p] = found
                error[places] += ((points - books[p][found]) ** 2).sum(1)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_arrays(
                [rows, pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)],
                ["row", "codes", "error"])
    return run


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
             scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    The table has ``id_col``, the columns named by ``keep``, ``codes`` (the
    number of the nearest entry for each part) and ``error`` (the squared
    distance between the scaled vector and what its codes stand for). Each
    component x counts as the integer ``floor(scale * x)``.

    Rows whose vector is null or holds null or non-finite components are left
    out; ids may be null or repeated. The codebooks start as the vectors with
    the smallest ids, so a table with fewer than ``entries`` rows has smaller
    ones, and an empty table has none. Vectors must be equally long, in a
    multiple of ``parts``. Only the codebooks and their sums reach the driver.
    """
    kept = list(dict.fromkeys([id_col, *keep]))
    table = vectors.filter(is_complete(F.col(vector_col))).select(
        F.struct(*kept).alias("row"), scaled(F.col(vector_col), scale).alias("vector"))
    first = table.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1)

    kinds = table.schema["row"].dataType.simpleString()
    inner = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in table.schema["row"].dataType.fields)
    chunks = materialize(table.mapInArrow(_chunks(width, parts), _CHUNK.format(kept=inner)), "vector-blocks")
    sums = [f"s{i}" for i in range(width // parts)]
    schema = "part long, entry long, n long, " + ", ".join(f"{s} long" for s in sums)
    for _ in range(rounds if first else 0):
        found = (chunks.mapInArrow(_sum_up(books, width), schema).groupBy("part", "entry")
                 .agg(F.sum("n"), *[F.sum(s) for s in sums]).collect())
        books = books.copy()
        for part, entry, n, *total in found:
            books[part, entry] = [s // n for s in total]
    coded = chunks.mapInArrow(_code(books, width), f"row {kinds}, codes array<int>, error long")
    return coded.select("row.*", "codes", "error"), books


def restore(codes: np.ndarray, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], axis=1) / scale
