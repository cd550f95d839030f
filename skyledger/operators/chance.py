"""Telling rows apart by a small table of bits, so that few of them have to be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Numbers of 64 bits in the table of ``split_by_chance``: at most about 50 MB.
BIT_WORDS = 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it, in upper or lower case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def split_by_chance(rows: DataFrame, key: str, some: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in ``some``, and those whose key surely isn't.

    ``some`` has the column ``key``. Its keys set bits of a table of at most
    ``BIT_WORDS`` numbers, which is broadcast whatever their number is. So only
    rows of the first kind have to be shuffled to join them with ``some``.
    """
    word, bits = free_name(rows, "bit_word"), free_name(rows, "bits")
    place = F.pmod(F.xxhash64(key), F.lit(64 * BIT_WORDS))
    table = some.select(place.alias(bits)).groupBy(F.shiftright(bits, 6).alias(word)).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({bits} % 64 AS int)))").alias(bits))
    marked = rows.withColumn(word, F.shiftright(place, 6)).join(F.broadcast(table), word, "left")
    there = F.coalesce(F.getbit(bits, (place % 64).cast("int")) == 1, F.lit(False))
    return tuple(marked.where(chosen).drop(word, bits) for chosen in (there, ~there))
