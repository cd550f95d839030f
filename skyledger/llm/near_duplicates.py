"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its five-word shingles. BagMinHash signatures
(Ertl, 2018) agree in each component with a probability equal to the weighted
Jaccard similarity: every shingle runs Poisson processes over its discretised
weight, and each component keeps the process point that comes first. Bands of
signature components bring similar documents together; within such a group
the multiset overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.stages import all_columns, components, numbered, settled
from skyledger.llm.tiles import Forest, by_tile, dealt_to_tiles
from skyledger.llm.words import chunks, find_words, mix, shingles, text_bytes
from skyledger.operators.chance import split_by_chance
from skyledger.sources import table_path

#: 40 bands of 9 rows find 99.7% of pairs at similarity 0.8, 7% at 0.5 and one in 10**11 at 0.04.
BANDS, ROWS = 40, 9
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Shingles compared in one tile's block; each document counts for 500 more.
TILE_WEIGHT = 500_000


def weighted_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: hash, text, count.

    A text with fewer than ``width`` words is one shingle. A text without any
    word is one shingle of all its characters; an empty or null one has none.
    """
    words = find_words(*text_bytes(texts))
    hashes, rows = shingles(words, width)
    wordless = np.flatnonzero((words.counts == 0) & (pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0))
    if len(wordless):
        whole = [hash_text(texts[int(i)].as_py()) for i in wordless]
        hashes, rows = np.append(hashes, np.array(whole, np.uint64)), np.append(rows, wordless)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(first)
    return hashes[starts], rows[starts], np.diff(np.append(starts, len(rows)))


def hash_text(text: str) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little")


def signatures(hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signature of each text: ``size`` components, all 0 without shingles.

    Weights are split at 1, 2, 4, ...; each interval a shingle reaches into has
    its own Poisson process of points (time, weight, component). A point counts
    if its weight lies below the shingle's. A text's processes run until a time
    by which all components very likely have a point; texts for which that was
    too short run for twice as long.
    """
    found = np.zeros((n_rows, size), np.uint64)
    total = np.bincount(rows, counts, n_rows)
    todo, span = total > 0, np.log(size) + 4
    while todo.any():
        best = np.full(n_rows * size, np.inf)
        points = []
        low, alive = 0, np.flatnonzero(todo[rows])
        while len(alive):
            seed = mix(hashes[alive] ^ np.uint64(low))
            points += _process(seed, rows[alive], counts[alive], low, max(1, low), span / total[rows[alive]], size, best)
            low += max(1, low)
            alive = alive[counts[alive] > low]
        signature = np.zeros(n_rows * size, np.uint64)
        for slot, time, name in points:
            wins = best[slot] == time
            signature[slot[wins]] = name[wins]
        full = todo & np.isfinite(best.reshape(n_rows, size)).all(axis=1)
        found[full] = signature.reshape(n_rows, size)[full]
        todo &= ~full
        span *= 2
    return found


def _process(seed, rows, counts, low, width, until, size, best) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Points of one weight interval's processes: signature slot, time and name of those that count."""
    time, rate, step = np.zeros(len(seed)), size * width, 0
    while len(seed):
        ahead = np.arange(step + 1, step + 1 + min(64, 1 + 100_000 // len(seed)), dtype=np.uint64)
        step += len(ahead)
        drawn = mix(seed[:, None] + ahead * _STEP)
        times = time[:, None] - np.cumsum(np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53), axis=1) / rate
        process, point = np.nonzero(times <= until[:, None])
        marks = mix(drawn[process, point])
        slot = rows[process] * size + ((marks >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        found = times[process, point]
        if low:
            height = low + ((marks & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            inside = height < counts[process]
            slot, found, marks = slot[inside], found[inside], marks[inside]
        np.minimum.at(best, slot, found)
        yield slot, found, marks
        on = times[:, -1] <= until
        seed, rows, counts, until, time = seed[on], rows[on], counts[on], until[on], times[on, -1]


def few_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """The column in slices whose signatures are made at once; a text's processes take some 100 kB."""
    for part in chunks(texts, 1 << 20):
        for start in range(0, len(part), 512):
            yield part.slice(start, 512)


def _sketches(width: int, bands: int, rows_per_band: int):
    """Task function: each document's multiset digest, number of shingles and band keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("n_shingles", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in few_texts(batch.column("text")):
                n = len(texts)
                hashes, rows, counts = weighted_shingles(texts, width)
                digest = np.zeros((n, 2), np.uint64)
                filled = np.unique(rows)
                if len(filled):
                    starts = np.searchsorted(rows, filled)
                    for half in range(2):
                        digest[filled, half] = np.add.reduceat(mix(hashes + np.uint64(half)) * counts.astype(np.uint64), starts)
                components_ = signatures(hashes, rows, counts, n, bands * rows_per_band).reshape(n, bands, rows_per_band)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (n, 1))
                for i in range(rows_per_band):
                    keys = mix(keys * _STEP + components_[:, :, i])
                total = np.bincount(rows, counts, n).astype(np.int64)
                offsets = np.arange(n + 1, dtype=np.int32) * bands
                yield pa.record_batch([
                    batch.column("doc_id").slice(at, n),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(16), n, [None, pa.py_buffer(digest.tobytes())]).cast(pa.binary()),
                    pa.array(total), pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel()),
                ], schema=schema)
                at += n

    return run


def _tile_links(width: int, threshold: float):
    """Task function: links that connect each tile's similar documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in by_tile(batches):
            a, b = similar(tile.column("text").combine_chunks(), tile.column("id").to_numpy(), width, threshold)
            if len(a):
                yield pa.record_batch({"a": a, "b": b})

    return run


def similar(texts: pa.Array, ids: np.ndarray, width: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the texts whose weighted Jaccard similarity reaches ``threshold``.

    The n-th copy of a shingle is an element of its own, so the overlap of two
    multisets is the number of elements they share. Elements become columns of
    0/1 matrices whose products count the shared ones of all pairs.
    """
    elements, rows, size = [], [], []
    at = 0
    for part in chunks(texts):
        hashes, row, counts = weighted_shingles(part, width)
        copies = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        elements.append(mix(np.repeat(hashes, counts) + copies.astype(np.uint64) * _STEP))
        rows.append(np.repeat(row, counts) + at)
        size.append(np.bincount(row, counts, len(part)))
        at += len(part)
    elements, rows, size = np.concatenate(elements), np.concatenate(rows), np.concatenate(size)
    order = np.argsort(elements, kind="stable")
    elements, rows = elements[order], rows[order]
    starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    uses = np.diff(np.append(starts, len(elements)))
    column = np.repeat(np.cumsum(uses > 1) - 1, uses)
    common = np.repeat(uses > 1, uses)
    rows, column = rows[common], column[common]
    n = len(size)
    shared = np.zeros((n, n), np.float32)
    step = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, [start, start + step])
        has = np.zeros((n, min(step, int(column[-1]) + 1 - start)), np.float32)
        has[rows[lo:hi], column[lo:hi] - start] = 1
        shared += has @ has.T
    links = np.zeros((n, n), bool)
    for start in range(0, n, 256):
        at = slice(start, start + 256)
        # in double precision, so that pairs right at the threshold count
        links[at] = shared[at].astype(np.float64) * (1 + threshold) >= threshold * (size[at, None] + size[None, :]) - 1e-6
    links &= shared > 0
    forest = Forest(n)
    forest.join(links, np.arange(n), np.arange(n))
    root = forest.roots()
    tied = np.flatnonzero(root != np.arange(n))
    return ids[tied], ids[root[tied]]


def sharing_a_band(sketches: DataFrame) -> DataFrame:
    """Groups ``grp`` of documents ``id`` such that any two with a common band key are in one.

    A group is named by its smallest document, which shares a band with every
    other. So documents that chance hits merely chain together never meet, and
    near copies, whose bands mostly have the same smallest document, are in few groups.
    """
    keys = sketches.select("id", F.explode("bands").alias("band"))
    least = keys.groupBy("band").agg(F.min("id").alias("grp"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(least, "band").select("id", "grp").distinct()


def near_duplicate_classes(docs: DataFrame, width: int = 5, threshold: float = 0.8,
                           bands: int = BANDS, rows_per_band: int = ROWS) -> DataFrame:
    """Class of each document among its near copies: ``doc_id``, ``class_id``, ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Two
    documents are linked if the weighted Jaccard similarity of their
    ``width``-word shingles is at least ``threshold``; a class holds all that
    links connect and is named by its smallest ``doc_id``, which is ``kept``.
    Every input row gives one row. A null or empty text is a class of its
    own; a text without words equals only the same text. Rows with one
    ``doc_id`` share their class, and a null ``doc_id`` has a null class and is
    kept.
    """
    sketches = settled(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches(width, bands, rows_per_band), "doc_id long, digest binary, n_shingles long, bands array<long>"))
    named = sketches.filter("doc_id is not null and n_shingles > 0")
    same = named.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    firsts = same.select(F.col("first.doc_id").alias("id"), "first.n_shingles", "first.bands")
    groups = settled(sharing_a_band(firsts))
    texts, _ = split_by_chance(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", groups)
    members = groups.join(texts.dropDuplicates(["id"]), "id")
    weight = F.coalesce(F.octet_length("text") / 6, F.lit(0)) + 500
    tiles = dealt_to_tiles(members, weight, TILE_WEIGHT).select("tile", "id", "text")
    linked = components(tiles.mapInArrow(_tile_links(width, threshold), "a long, b long")
                        .unionByName(named.join(same.select("digest", F.col("first.doc_id").alias("b")), "digest")
                                     .select(F.col("doc_id").alias("a"), "b").filter("a <> b")))
    return (sketches.select("doc_id").join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, with all columns of ``docs``.

    Every row counts as a document of its own, also one that repeats a ``doc_id``
    or has none. The smallest ``doc_id`` of a class stays.
    """
    rows, row = numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col(row).alias("doc_id"), "text"))
    members = (classes.select(F.col("doc_id").alias(row), "class_id")
               .join(rows.select(row, F.col("doc_id").isNull().alias("nameless"), "doc_id"), row))
    first = members.groupBy("class_id").agg(F.min(F.struct("nameless", "doc_id", row))[row].alias("first"), F.count("*").alias("n"))
    copies = settled(members.join(first.where("n > 1"), "class_id").where(F.col(row) != F.col("first")).select(row))
    perhaps, surely_kept = split_by_chance(rows, row, copies)
    return surely_kept.unionByName(perhaps.join(copies, row, "left_anti")).select(all_columns(docs))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
