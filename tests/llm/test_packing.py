"""Packed sequences against a packing of single documents and the tokenizer's own output."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.packing import TokenBytes, pack_documents, packing_plan


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def sequences_one_by_one(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        best = min((free for free in room if free >= length), default=None)
        if best is not None:
            room.remove(best)
        room.append((capacity if best is None else best) - length)
    return len(room)


@pytest.mark.parametrize("seed", range(12))
def test_plan_packs_as_well_as_single_documents(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 37, 100])
    lengths = [min(capacity, int(rng.expovariate(1 / rng.choice([3, 12, 40]))) + 1) for _ in range(rng.choice([1, 40, 700]))]
    histogram = collections.Counter(lengths)
    taken = collections.defaultdict(list)
    for slots in packing_plan(histogram, capacity):
        for i in range(slots.count):
            taken[slots.sequence + i // slots.each].append((slots.offset + i % slots.each * slots.length, slots.length))
    assert collections.Counter(length for places in taken.values() for _, length in places) == histogram
    for places in taken.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    assert len(taken) == sequences_one_by_one(lengths, capacity)


def test_words_give_the_tokenizers_own_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("skyledger.llm.packing.PART", 50)
    own, tokens, rng = Tokenizer.from_str(tokenizer), TokenBytes(tokenizer), random.Random(3)
    letters = ["a", "B", "é", "ß", " ", "  ", "\n", "\t", "1", "²", "'s", "'ll", "!", "<|endoftext|>", "\x1c", "\x85", " ", "中", "՘", "🙂", "the", " of"]
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randrange(120)))
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_piece_has_a_place_of_its_own(spark, tokenizer):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["one", "two", "three"], k=rng.choice([0, 1, 5, 15, 16, 40, 300]))) for _ in range(200)] + [None, "", ""]
    rows = [(i % 150, text, 5) for i, text in enumerate(texts)] + [(None, "no name", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    got = pack_documents(docs, tokenizer, capacity=32, end_id=0).collect()
    own = Tokenizer.from_str(tokenizer)
    wanted = collections.Counter()
    for doc_id, text, _ in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            wanted[doc_id, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())] += 1
    assert collections.Counter(tuple(row[:5]) for row in got) == wanted
    ends = collections.defaultdict(int)
    for row in sorted(got, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 32 and len(ends) == sequences_one_by_one([row.length for row in got], 32)
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
