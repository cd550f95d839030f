"""Spelling variants against a comparison of all pairs of made-up words."""

import collections
import random
import re

import pytest

from skyledger.llm import spelling
from skyledger.llm.spelling import MODULUS, neighbour_steps, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def variants(texts):
    counts = collections.Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    forms, near = {}, {}
    for word in words:
        close = [other for other in words if one_edit_apart(word, other)]
        near[word] = len(close)
        best = min(close, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    found = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, n, near[word], words.get(forms[word])))
    return found


@pytest.mark.parametrize("block", [20_000, 60])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    rng = random.Random(9)
    pool = ["banana", "bananas", "Éclairs", "éclairs", "straße", "a" * 3000, "b" + "a" * 3000]
    for _ in range(60):
        word = "".join(rng.choices("abcdé", k=rng.randint(6, 9)))
        pool.append(word)
        for _ in range(3):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "x", word[at] + "b"]) + word[at + 1:]
            pool.append(word)
    texts = [" ".join([word] * rng.choice([2, 5, 6, 30, 31, 160])) for word in pool]
    texts += [None, "", "12 .", "bananas, BANANAS!\nBananas-bananas", "short words are left out " * 9]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string").repartition(3)
    got = [tuple(row) for row in spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == variants(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_each_pair_of_blocks_meets_once():
    steps = neighbour_steps()
    both = {step % MODULUS for step in steps} | {-step % MODULUS for step in steps}
    assert len(both) == 2 * len(steps) and 0 not in both
