"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Equal vectors are compared once. Each vector is rounded to one signed byte per
component and a step, and the length of what rounding took away is kept as its
error. All vectors of one length are dealt into blocks, and every pair of blocks
is a tile, so no pair is left out at any size. Tiles receive and multiply only
the bytes. With both errors, a product proves that a pair lies above the
threshold, or below it, or leaves it open. Only vectors with an open pair are
sent to its tile once more, in full precision, to decide the open pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.stages import components, settled
from skyledger.llm.tiles import Forest, by_tile, dealt_to_tiles
from skyledger.sources import table_path

#: Rounded vectors of a block together, with 64 bytes for each one's other columns: 16,384 vectors of 64 components.
BLOCK_BYTES = 2 << 20
#: Products that a tile computes at once.
PRODUCTS = 1 << 21
#: Covers the rounding of steps and their products to single precision.
SLACK = 1e-6


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which have one length, scaled to length 1 in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each vector its bytes (``codes``), ``step`` and ``error``: the vector is ``codes * step``, off by ``error``."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding"))
        for length in pc.unique(lengths).to_pylist():
            alike = batch.filter(pc.equal(lengths, length))
            at_once = max(1, (1 << 20) // length)
            for part in (alike.slice(start, at_once) for start in range(0, alike.num_rows, at_once)):
                vectors = unit_vectors(part.column("embedding"))
                step = np.abs(vectors).max(axis=1) / 127
                codes = np.rint(vectors / step[:, None]).astype(np.int8)
                error = np.linalg.norm(vectors - codes * step[:, None], axis=1)
                packed = pa.Array.from_buffers(pa.binary(length), len(codes), [None, pa.py_buffer(codes.tobytes())])
                yield pa.record_batch({**{name: part.column(name) for name in ("id", "copies", "embedding")},
                                       "codes": packed.cast(pa.binary()), "step": step, "error": error})


def _strips(tile: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows and columns of each strip of a tile, with two tables of them: pairs surely linked, and open pairs."""
    block, step, error = (tile.column(name).to_numpy() for name in ("block", "step", "error"))
    codes = np.frombuffer(b"".join(tile.column("codes").to_pylist()), np.int8).reshape(len(block), -1)
    own = tile.column("own")[0].as_py()
    rows = np.flatnonzero(block == block[0])
    columns = rows if own else np.flatnonzero(block != block[0])
    if not len(columns):
        return
    # whole numbers up to 2^24 are exact in single precision, so these products of bytes are exact too
    kind = np.float32 if codes.shape[1] * 127 ** 2 <= 1 << 24 else np.float64
    left, right = codes[rows].astype(kind), codes[columns].astype(kind).T
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, where |y| = 1 and |x'| <= 1 + |x - x'|
    most_off = error[rows] + (1 + error[rows]) * error[columns].max() + SLACK
    at_least, surely = (((threshold + off) / step[rows]).astype(kind)[:, None] for off in (-most_off, most_off))
    strip = max(1, PRODUCTS // len(columns))
    for start in range(0, len(rows), strip):
        here, there = rows[start:start + strip], columns[start if own else 0:]
        products = left[start:start + strip] @ right[:, start if own else 0:]
        products *= step[there].astype(kind)
        sure = products >= surely[start:start + strip]
        unclear = products >= at_least[start:start + strip]
        unclear &= ~sure
        if own:
            for pairs in (sure, unclear):
                pairs[:, :len(here)] = np.triu(pairs[:, :len(here)], 1)
        a, b = np.nonzero(unclear)
        cosine = products[a, b] * step[here[a]]
        off = error[here[a]] + (1 + error[here[a]]) * error[there[b]] + SLACK
        sure[a, b] = cosine - off >= threshold
        unclear[a, b] = (cosine + off >= threshold) & (cosine - off < threshold)
        yield here, there, sure, unclear


def _tile_links(threshold: float):
    """Task function: for each vector, its links in this tile, one link into its tree, and whether pairs stay open.

    With the column ``embedding``, it decides the open pairs and counts only these.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in by_tile(batches):
            tile = tile.combine_chunks()
            ids, copies = (tile.column(name).to_numpy() for name in ("id", "copies"))
            vectors = unit_vectors(tile.column("embedding").chunk(0)) if "embedding" in tile.column_names else None
            links, undecided, forest = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), Forest(len(ids))
            for rows, columns, linked, unclear in _strips(tile, threshold):
                if vectors is None:
                    undecided[rows] |= unclear.any(axis=1)
                    undecided[columns] |= unclear.any(axis=0)
                else:
                    linked = unclear
                some, others = linked.any(axis=1), linked.any(axis=0)
                if not some.any():
                    continue
                rows, columns, linked = rows[some], columns[others], linked[np.ix_(some, others)]
                if vectors is not None:
                    linked &= vectors[rows] @ vectors[columns].T >= threshold
                links[rows] += linked @ copies[columns]
                links[columns] += copies[rows] @ linked
                # first one link of each column, after which few links of the rows still join anything
                first = linked.argmax(axis=0)[:, None] == np.arange(len(rows))
                forest.join(first & linked.T, columns, rows)
                forest.join(linked, rows, columns)
            told = np.flatnonzero((links > 0) | undecided)
            if len(told):
                yield pa.record_batch({
                    "id": ids[told], "links": links[told], "root": ids[forest.roots()[told]], "undecided": undecided[told],
                    **{name: tile.column(name).chunk(0).take(pa.array(told)) for name in ("tile", "block", "own")}})

    return run


_FOUND = "id long, links long, root long, undecided boolean, tile long, block long, own boolean"


def linked_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links and group of each vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. Two
    vectors are linked if their cosine is at least ``threshold``; a group is named
    by the smallest ``vec_id`` that links reach. Vectors that are null, empty or zero,
    or hold null or non-finite components, link with nothing, and vectors of
    different lengths never link. Each row, also one that repeats a ``vec_id``,
    counts as a vector; a null ``vec_id`` has no group.
    """
    size = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = settled(
        size.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .mapInArrow(_rounded, "id long, copies long, embedding array<double>, codes binary, step double, error double"))
    coded = distinct.drop("embedding").withColumn("grp", F.length("codes"))
    tiles = dealt_to_tiles(coded, F.length("codes") + 64, BLOCK_BYTES)
    proved = settled(tiles.mapInArrow(_tile_links(threshold), _FOUND))
    again = (proved.filter("undecided").select("tile", "block", "own", "id").join(distinct, "id")
             .repartition("tile").sortWithinPartitions("tile", "id"))
    found = proved.unionByName(settled(again.mapInArrow(_tile_links(threshold), _FOUND)))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    described = (distinct.join(links, "id", "left").join(groups, "id", "left")
                 .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return (size.join(described, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
