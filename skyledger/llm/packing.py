"""Packing tokenised documents into sequences of one length by best fit.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length alone: from long to short, all pieces of a
length go into the sequences with the least room that still holds them. The
plan is a short list of runs of slots, however many documents there are. Each
piece then takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.llm.stages import settled
from skyledger.llm.token_counts import byte_letters
from skyledger.sources import table_path

#: How byte-level vocabularies cut texts before they look for pieces.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters up to here are letters, digits or spaces in every version of Unicode alike.
SETTLED_CHARACTERS = 0x530
#: Letters of a long text that are cut at once, and words whose tokens a task remembers.
PART, REMEMBERED = 1 << 20, 500_000


class Slots(NamedTuple):
    """Slots for ``count`` pieces of one length, from rank ``first`` on.

    They lie in neighbouring sequences from ``sequence`` on, ``each`` in every
    one, beginning at ``offset``.
    """

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def packing_plan(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: slots for every piece, sorted by length and rank.

    ``room`` keeps runs of neighbouring sequences that are filled alike, by free
    tokens. A full run has less than half of its room left, and each length leaves
    at most one run half used, so a plan has under 70,000 entries for 2,048 tokens.
    """
    plan: list[Slots] = []
    room: list[tuple[int, int, int]] = []
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, first = histogram[length], 0
        while left:
            at = bisect_left(room, (length, -1, -1))
            if at < len(room):
                free, sequence, sequences = room.pop(at)
            else:
                free, sequence, sequences = capacity, opened, -(-left // (capacity // length))
                opened += sequences
            each = free // length
            full = min(sequences, left // each)
            rest = left - full * each if full < sequences else 0
            for some, pieces in ((full, each), (min(rest, 1), rest)):
                if some:
                    plan.append(Slots(length, first, some * pieces, sequence, pieces, capacity - free))
                    if free > pieces * length:
                        insort(room, (free - pieces * length, sequence, some))
                    first, left = first + some * pieces, left - some * pieces
                    sequence, sequences = sequence + some, sequences - some
            if sequences:
                insort(room, (free, sequence, sequences))
    return sorted(plan)


def settled_pretoken() -> str:
    """``PRETOKEN`` for texts of settled characters, with classes spelled out: ``re`` then needs half the time."""
    classes = {r"\p{L}": "L", r"\p{N}": "N"}
    spelled = PRETOKEN.replace(r"\s+(?!\S)|\s+", r"[\s]+(?![^\s])|[\s]+").replace(r"\s", r"\t-\r \x85\xa0")
    for name, kind in classes.items():
        members = "".join(f"\\u{c:04x}" for c in range(SETTLED_CHARACTERS + 1) if unicodedata.category(chr(c))[0] == kind)
        spelled = spelled.replace(f" ?{name}+", f" ?[{members}]+").replace(name, members)
    return spelled


class TokenBytes(dict):
    """Token ids of texts as little-endian 32-bit numbers, remembered word by word."""

    def __init__(self, tokenizer: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        described = json.loads(tokenizer)
        special = [token["content"] for token in described["added_tokens"]]
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ids = described["model"]["vocab"]
        merged = [ids["".join(pair)] for pair in described["model"]["merges"]]
        # pieces whose ids rise in the order of their merges can be ranked by id, which is ten times faster
        self.ranked = merged == sorted(merged) and tiktoken.Encoding(
            "pieces", pat_str=PRETOKEN, special_tokens={},
            mergeable_ranks={bytes(map(byte_of.__getitem__, piece)): i for piece, i in ids.items() if piece not in special})
        self.markers = set(special)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.words = re.compile(settled_pretoken())
        self.unsettled = re.compile(f"[^\0-{chr(SETTLED_CHARACTERS)}]")
        self.edge = re.compile(r"(?<=\S)(?=\s)")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ranked = self.ranked and word not in self.markers
        ids = array("I", self.ranked.encode_ordinary(word)).tobytes() if ranked else self.whole(word)
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def parts(self, text: str) -> Iterator[str]:
        """The text cut before white space, where no token reaches across."""
        start = 0
        while len(text) - start > PART and (edge := self.edge.search(text, start + PART)):
            yield text[start:edge.start()]
            start = edge.start()
        yield text[start:] if start else text

    def of(self, text: str) -> bytes:
        found = []
        for part in self.parts(text):
            if not self.is_settled(part):
                found.append(self.whole(part))
            elif any(marker in part for marker in self.markers):
                # every second one is a special token's own text
                for i, some in enumerate(self.special.split(part)):
                    found += map(self.__getitem__, [some] if i % 2 else self.words.findall(some))
            else:
                found += map(self.__getitem__, self.words.findall(part))
        return b"".join(found)

    def is_settled(self, text: str) -> bool:
        try:
            return bool(text.encode("latin-1")) or not text
        except UnicodeEncodeError:
            return not self.unsettled.search(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens in pieces of at most ``capacity``.

    Adds ``task`` and ``place``: the piece's rank among those of its length in its task.
    """
    import zlib

    # each Python worker makes its own tokens from this and keeps them for its next tasks
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokens" not in shared.value:
            shared.value["tokens"] = TokenBytes(shared.value["tokenizer"])
        tokens = shared.value["tokens"]
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, lengths, sums, places = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = memoryview(tokens.of(text.as_py() or "") + end)
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[4 * start:4 * stop]))
                    places.append(seen[stop - start])
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                *(pa.array(values, pa.int64()) for values in (starts, lengths, sums)),
                pa.array([task] * len(rows), pa.int32()), pa.array(places, pa.int64()),
            ], names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """A place in a sequence for every piece of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.
    ``tokenizer`` is the JSON text of a byte-level vocabulary. A document is its
    tokens and ``end_id``; one longer than ``capacity`` is cut into full
    sequences, the first piece taking what is left over. A null or empty text
    is ``end_id`` alone. Every row counts as a document, also one that repeats a
    ``doc_id`` or has none. Columns: ``doc_id``, ``piece``, ``start`` (tokens
    before it in its document), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (tokens before it in its sequence).
    """
    pieces = settled(token_pieces(docs, tokenizer, capacity, end_id))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(packing_plan(histogram, capacity), np.int64).reshape(-1, len(Slots._fields))
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = dict(zip(Slots._fields, shared.value.T))
        # length and rank as one number, by which the plan is sorted
        keys = (slots["length"] << 48) + slots["first"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            step, within = np.divmod(rank - slots["first"][at], slots["each"][at])
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(slots["sequence"][at] + step), pa.array(slots["offset"][at] + within * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(before, ["length", "task"]).select(*columns, (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The corpus packed into sequences of 2,048 tokens.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
