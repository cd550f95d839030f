"""Finding passages of benchmark items in training documents with suffix arrays.

Each batch of documents is a shard with a suffix array over its words. Benchmark
suffixes are looked up in it by binary search; the run of suffixes that
begin with the searched words gives all their occurrences. Occurrences that
continue each other join into the longest verbatim matches.

A benchmark of any size is searched in parts of whole items. Of each part, only
the suffixes whose hash also occurs in the batch are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.words import Words, chunks, find_words, mix, text_bytes
from skyledger.sources import table_path

#: Benchmark words searched at once; a longer item is a part of its own.
PART_WORDS = 1_000_000

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "struct<n_words:long,n_hit:long,matches:array<struct<item_id:string,start:long,length:long>>>"


@dataclass
class Benchmark:
    """Words of all items one after the other, about 12 bytes each: hashes, and a mark of the window that begins there."""

    width: int
    names: list[str]
    counts: np.ndarray
    hashes: np.ndarray
    marks: np.ndarray


@dataclass
class Passages:
    """Windows of benchmark items: words, length, item and place; which word pairs begin one."""

    width: int
    keys: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    places: np.ndarray
    openings: np.ndarray


def suffix_keys(words: Words, starts: np.ndarray, lengths: np.ndarray | int, width: int) -> np.ndarray:
    """First ``lengths`` words of the suffixes at ``starts`` as byte strings that sort word by word."""
    at = starts[:, None] + np.arange(width)
    there = (np.arange(width) < np.reshape(lengths, (-1, 1))) & (at < len(words.rows))
    at = np.minimum(at, max(len(words.rows) - 1, 0))
    there &= words.rows[at] == words.rows[starts][:, None]
    return np.ascontiguousarray(np.where(there, words.hashes[at], 0).astype(">u8")).view(f"S{8 * width}").ravel()


def _opening(words: Words, starts: np.ndarray, single: np.ndarray | bool) -> np.ndarray:
    """20-bit hash of the first two words of suffixes, or of the first word alone."""
    following = words.hashes[np.minimum(starts + 1, len(words.rows) - 1)]
    return ((words.hashes[starts] * _PAIR + np.where(single, np.uint64(0), following)) >> np.uint64(44)).astype(np.int64)


def _marks(hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """24-bit hashes of the first 1, 2, ... ``width`` words at each place."""
    total = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        total *= _PAIR
        total[:max(len(hashes) - step, 0)] += hashes[step:]
        yield (mix(total) >> np.uint64(40)).astype(np.uint32)


def benchmark_words(benchmark: DataFrame, width: int) -> Benchmark:
    """The words of all items that have an id and a text."""
    table = benchmark.select(F.col("item_id").cast("string"), "text").filter("item_id is not null and text is not null").toArrow()
    counts, hashes, marks = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint32)]
    for column in table.column("text").chunks:
        for part in chunks(column):
            words = find_words(*text_bytes(part))
            lengths = np.minimum(words.counts, width)[words.rows]
            mark = np.zeros(len(words.rows), np.uint32)
            for length, found in enumerate(_marks(words.hashes, width), 1):
                mark[lengths == length] = found[lengths == length]
            counts.append(words.counts)
            hashes.append(words.hashes)
            marks.append(mark)
    return Benchmark(width, table.column("item_id").to_pylist(), *map(np.concatenate, (counts, hashes, marks)))


def passages_met(benchmark: Benchmark, words: Words) -> Iterator[Passages]:
    """For each part of the benchmark, the windows of ``width`` words that may occur among ``words``.

    A shorter item is one window.
    """
    width, ends = benchmark.width, np.cumsum(benchmark.counts)
    lengths = set(np.unique(np.minimum(benchmark.counts, width)).tolist())
    here = np.zeros(1 << 24, bool)
    for length, found in enumerate(_marks(words.hashes, width), 1):
        if length in lengths:
            here[found] = True
    first = 0
    while first < len(ends):
        begin = ends[first - 1] if first else 0
        beyond = max(first + 1, int(np.searchsorted(ends, begin + PART_WORDS, "right")))
        counts = benchmark.counts[first:beyond]
        part = Words(benchmark.hashes[begin:ends[beyond - 1]], np.repeat(np.arange(len(counts)), counts), counts)
        starts = np.flatnonzero(here[benchmark.marks[begin:ends[beyond - 1]]]
                                & (part.places <= np.maximum(counts - width, 0)[part.rows]))
        if len(starts):
            rows, size = part.rows[starts], np.minimum(counts, width)[part.rows[starts]]
            openings = np.zeros(1 << 20, bool)
            openings[_opening(part, starts, size == 1)] = True
            yield Passages(width, suffix_keys(part, starts, size, width), size, rows + first, part.places[starts], openings)
        first = beyond


def find_passages(words: Words, passages: Passages) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches: first word's index, length in words, item.

    Suffixes that begin with no benchmark window's first two words can't match
    and stay out of the suffix array.
    """
    everywhere = np.arange(len(words.rows))
    none = np.empty(0, np.int64)
    if not len(everywhere) or not len(passages.keys):
        return none, none, none
    kept = passages.openings[_opening(words, everywhere, False)]
    if (passages.lengths == 1).any():
        kept |= passages.openings[_opening(words, everywhere, True)]
    suffixes = np.flatnonzero(kept)
    keys = suffix_keys(words, suffixes, passages.width, passages.width)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    first = np.searchsorted(keys, passages.keys, "left")
    beyond = np.where(np.arange(passages.width) < passages.lengths[:, None], 0, np.iinfo(np.uint64).max).astype(">u8")
    last = passages.keys.view(np.uint8).reshape(len(first), -1) | beyond.view(np.uint8).reshape(len(first), -1)
    last = np.searchsorted(keys, np.ascontiguousarray(last).view(keys.dtype).ravel(), "right")
    found = np.maximum(last - first, 0)
    window = np.repeat(np.arange(len(found)), found)
    start = suffixes[np.repeat(first, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]
    item, length = passages.items[window], passages.lengths[window]
    shift = start - passages.places[window]
    order = np.lexsort((start, shift, item))
    start, item, shift, length = start[order], item[order], shift[order], length[order]
    if not len(start):
        return none, none, none
    fresh = np.ones(len(start), bool)
    fresh[1:] = ((start[1:] != start[:-1] + 1) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1])
                 | (words.rows[start[1:]] != words.rows[start[:-1]]))
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(start)) - 1
    return start[heads], start[tails] + length[tails] - start[heads], item[heads]


def passages_in(text: Column, benchmark: DataFrame, width: int = 10) -> Column:
    """Benchmark passages in each text: number of words, of words in a passage, and all matches.

    A match is ``width`` or more consecutive words that an item also has, or a
    whole shorter item; ``start`` is its first word's place in the text. A null
    text has no words. Items without id or text match nothing.
    """
    spark = benchmark.sparkSession
    shared = spark.sparkContext.broadcast(vars(benchmark_words(benchmark, width)))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct(
        [("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())])))])

    @F.arrow_udf(_FOUND)
    def matches(texts: pa.Array) -> pa.Array:
        benchmark, parts = Benchmark(**shared.value), []
        names = pa.array(benchmark.names, pa.string())
        for part in chunks(texts):
            words = find_words(*text_bytes(part))
            met = [find_passages(words, passages) for passages in passages_met(benchmark, words)]
            start, length, item = map(np.concatenate, zip((np.empty(0, np.int64),) * 3, *met))
            edge = np.zeros(len(words.rows) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + length, -1)
            hit = np.bincount(words.rows, np.cumsum(edge[:-1]) > 0, len(part)).astype(np.int64)
            row = words.rows[start] if len(start) else start
            order = np.lexsort((start, row))
            found = pa.StructArray.from_arrays(
                [names.take(pa.array(item[order])), pa.array(words.places[start[order]] if len(start) else start),
                 pa.array(length[order])], names=["item_id", "start", "length"])
            bounds = np.append(0, np.cumsum(np.bincount(row, minlength=len(part)))).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.counts.astype(np.int64)), pa.array(hit), pa.ListArray.from_arrays(bounds, found)],
                names=["n_words", "n_hit", "matches"]).cast(kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return matches(text)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no passage with the benchmark, all columns kept."""
    return docs.filter(passages_in(F.col("text"), benchmark)["n_hit"] == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of benchmark passages in every document of the corpus, and a digest of the items they come from."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("found.matches.item_id"))
    return (docs.select("doc_id", passages_in(F.col("text"), benchmark).alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
