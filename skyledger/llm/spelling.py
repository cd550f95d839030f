"""Grouping spelling variants of the corpus's words by blocked Gram matrices.

One edit changes the letter counts of a word by a squared distance of at most
two. Words are dealt into blocks by coarse letter counts, so that a word's
neighbours lie in few blocks. A task multiplies the letter-count matrices of
neighbouring blocks, which gives the squared distances of all their pairs, and
checks the edits of the close ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.stages import settled
from skyledger.llm.words import chunks

#: A word is a longest run of these.
LETTERS = r"A-Za-zÀ-ÿ"
#: Letters that are counted together when words are dealt into blocks; all others are the last group.
GROUPS = ["agmsyéêèë", "bhntzáàâä", "ciouíìîï", "djpvóòôö", "ekqwúùûü"]
#: Each group's weight in a block's number. All sums and differences of two weights differ.
MODULUS = (1 << 31) - 1
WEIGHTS = [pow(48271, power, MODULUS) for power in range(1, len(GROUPS) + 2)]
#: Letters in one block, and distinct words that a task counts before it passes them on.
BLOCK_LETTERS, COUNTED = 20_000, 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` in the column ``text``, A-Z as a-z; null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        find, seen = re.compile(f"[{LETTERS}]+").findall, Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # lower() on bytes changes A-Z alone
                seen.update(find((text.as_py() or "").encode().lower().decode()))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def block_number(word: Column) -> Column:
    """Number of the block of all words with the same letter counts by group."""
    counted = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    others = F.length(word) - sum(counted[1:], counted[0])
    terms = [count.cast("long") * weight for count, weight in zip([*counted, others], WEIGHTS)]
    return F.pmod(sum(terms[1:], terms[0]), F.lit(MODULUS))


def neighbour_steps() -> list[int]:
    """What one edit adds to a block's number: a letter more, or one for another.

    The opposite edits lead from the other word to this one.
    """
    return WEIGHTS + [a - b for i, a in enumerate(WEIGHTS) for b in WEIGHTS[:i]]


def compared(words: DataFrame) -> DataFrame:
    """Rows of ``words`` once per tile that needs them, sorted by tile.

    The words of one block are the tile's hosts; words of neighbouring blocks
    are ``guest``. Large blocks are split into several tiles.
    """
    named = words.withColumn("block", block_number(F.col("word")))
    blocks = named.groupBy("block").agg(F.ceil(F.sum(F.length("word")) / F.lit(BLOCK_LETTERS)).alias("parts"))
    hosts = named.join(blocks, "block").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts"))).drop("parts")
    visits = F.explode(F.array(*(F.pmod(F.col("block") + F.lit(step), F.lit(MODULUS)) for step in neighbour_steps())))
    guests = (named.select("word", "n", visits.alias("block")).join(blocks, "block")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))
    siblings = hosts.filter("part > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("part") - 1)))
    every = hosts.withColumn("guest", F.lit(False)).unionByName(guests.unionByName(siblings).withColumn("guest", F.lit(True)))
    return (every.select(F.xxhash64("block", "part").alias("tile"), "guest", "word", "n")
            .repartition("tile").sortWithinPartitions("tile", "guest"))


class Spelled:
    """Some words as a matrix of code points, ended by zeros, and one of letter counts."""

    def __init__(self, words: np.ndarray):
        self.words = words.astype(str)
        self.lengths = np.char.str_len(self.words)
        self.letters = np.ascontiguousarray(self.words).view(np.uint32).reshape(len(words), -1)
        row, place = np.nonzero(self.letters)
        # letters may share a column: a near word's distance can only shrink
        self.counts = np.bincount(row * 32 + self.letters[row, place] % 32, minlength=len(words) * 32).reshape(-1, 32)

    def near(self, other: Spelled) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that differ by one inserted, deleted or replaced letter."""
        kind = np.float32 if max(self.letters.shape[1], other.letters.shape[1]) < 2000 else np.float64
        a, b = self.counts.astype(kind), other.counts.astype(kind)
        distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
        rows, columns = np.nonzero((distance <= 2) & (np.abs(self.lengths[:, None] - other.lengths) <= 1))
        step = max(1, (1 << 22) // max(self.letters.shape[1], other.letters.shape[1]))
        good = [self.one_edit(other, rows[at:at + step], columns[at:at + step]) for at in range(0, len(rows), step)]
        kept = np.concatenate(good) if good else np.zeros(0, bool)
        return rows[kept], columns[kept]

    def one_edit(self, other: Spelled, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Whether the words differ in one place, or do after the longer one's letter there is left out."""
        width = max(self.letters.shape[1], other.letters.shape[1]) + 1
        a, b = (np.pad(side.letters[at], ((0, 0), (0, width - side.letters.shape[1])))
                for side, at in ((self, rows), (other, columns)))
        swap = (self.lengths[rows] > other.lengths[columns])[:, None]
        short, long = np.where(swap, b, a), np.where(swap, a, b)
        differs = short != long
        first = differs.argmax(axis=1)
        after = np.arange(width - 1) >= first[:, None]
        inserted = ~((short[:, :-1] != long[:, 1:]) & after).any(axis=1)
        return np.where(self.lengths[rows] == other.lengths[columns], differs.sum(axis=1) == 1, inserted)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: both directions of every pair of near words."""
    tile, hosts = None, []
    for batch in batches:
        tiles, guest = batch.column("tile").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
        words, n = batch.column("word").to_numpy(zero_copy_only=False), batch.column("n").to_numpy()
        edges = np.flatnonzero((tiles[1:] != tiles[:-1]) | (guest[1:] != guest[:-1])) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(tiles)]):
            if start == stop:
                continue
            if tiles[start] != tile:
                tile, hosts = tiles[start], []
            if guest[start] and not hosts:
                continue
            spelled, uses = Spelled(words[start:stop]), n[start:stop]
            if not guest[start]:
                hosts.append((spelled, uses))
            for host, host_uses in hosts:
                a, b = spelled.near(host)
                if host is spelled:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    yield pa.record_batch({
                        "word": pa.array(np.concatenate([spelled.words[a], host.words[b]])),
                        "near": pa.array(np.concatenate([host.words[b], spelled.words[a]])),
                        "near_n": pa.array(np.concatenate([host_uses[b], uses[a]]))})


def roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``: ``word`` and ``root``.

    Each round doubles the steps taken. A form is more frequent than its word, so there are no circles.
    """
    reached = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        reached = settled(reached)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = reached.join(onward, "root", "left")
        if reached.filter("further is not null").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """The likely right spelling of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``docs`` has ``text``; other columns are not read, and repeated rows count
    each time. Words have at least ``shortest`` letters and ``fewest``
    occurrences ``n``. Two words are near if one inserted, deleted or replaced
    letter tells them apart. A word's ``form`` is its most frequent near word
    (of equal ones the first in code-point order) if that occurs at least
    ``ratio`` times as often (``ratio`` is above 1), else null; ``root`` follows
    forms to the last. A table without such words gives no rows.
    """
    words = settled(word_counts(docs).filter((F.length("word") >= shortest) & (F.col("n") >= fewest)))
    near = compared(words).mapInArrow(_near_words, "word string, near string, near_n long")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = settled(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")))
    return formed.join(roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
