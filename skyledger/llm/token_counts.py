"""Counting word pieces in linear time.

A vocabulary's trie gets failure links: where a word leaves the trie, the link
leads to the node of what remains after the longest pieces so far, and a
precomputed count says how many pieces that were. Each letter is read once and
no piece is built (the linear maximum matching of Song et al., 2021).
"""

from __future__ import annotations

import json
import os
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.sources import table_path

#: Stands for the end of a word, as "</w>" does in the vocabulary file.
END = "\x00"
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Words whose lengths a task remembers.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of greedy longest pieces of each word; unseen words are counted on first use."""

    def __init__(self, edges: dict[tuple[int, str], int], link: list[int], popped: list[int]):
        super().__init__()
        self.edges, self.link, self.popped = edges, link, popped

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: str) -> int:
        """A word that greedy cutting can't finish counts as one unknown piece.

        That holds also if other cuts would spell it, such as "thre", whose last piece
        has no form that ends a word: 2.9% of the words of a sample in four languages.
        """
        node, count = 0, 0
        for letter in word + END:
            while (following := self.edges.get((node, letter))) is None:
                if self.link[node] < 0:
                    return 1
                count += self.popped[node]
                node = self.link[node]
            node = following
        while node:
            if self.link[node] < 0:
                return 1
            count += self.popped[node]
            node = self.link[node]
        return count


def automaton(pieces: set[str]) -> tuple[dict[tuple[int, str], int], list[int], list[int]]:
    """Trie edges, failure links (-1: none) and pieces popped by each link."""
    edges: dict[tuple[int, str], int] = {}
    children: list[list[tuple[str, int]]] = [[]]
    final = [False]
    for piece in pieces:
        node = 0
        for letter in piece:
            if (node, letter) not in edges:
                edges[node, letter] = len(children)
                children[node].append((letter, len(children)))
                children.append([])
                final.append(False)
            node = edges[node, letter]
        final[node] = True
    link, popped = [-1] * len(children), [0] * len(children)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for letter, node in children[parent]:
            queue.append(node)
            if final[node]:
                link[node], popped[node] = 0, 1
                continue
            back, count = link[parent], popped[parent]
            while back >= 0 and (back, letter) not in edges:
                back, count = link[back], count + popped[back]
            if back >= 0:
                link[node], popped[node] = edges[back, letter], count
    return edges, link, popped


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def read_pieces(path: str) -> set[str]:
    """Pieces of a vocabulary file in the JSON format of word-level byte-pair tokenizers."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    return {piece.replace("</w>", END) for piece in described["model"]["vocab"] if piece not in special}


def token_count(text: Column, spark: SparkSession, pieces: set[str]) -> Column:
    """Pieces of each text, cut greedily word by word; a null or blank text has none.

    Texts are brought to NFC and lower case. The automaton is as large as the
    vocabulary and is read by the driver, so executors need no file.
    """
    shared = spark.sparkContext.broadcast(automaton(pieces))
    state: dict[str, object] = {}

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        import unicodedata

        import regex

        if not state:
            state.update(counter=PieceCounter(*shared.value), word=regex.compile(WORD), letters=byte_letters())
        counter, find, letters = state["counter"], state["word"].findall, state["letters"]
        counts = []
        for value in texts:
            text = unicodedata.normalize("NFC", value.as_py() or "").lower()
            spelled = text if text.isascii() else None
            words = find(text)
            if spelled is None:
                words = [w if w.isascii() else "".join(map(letters.__getitem__, w.encode("utf-8", "replace"))) for w in words]
            counts.append(sum(map(counter.__getitem__, words)))
        return pa.array(counts, pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces of every document of the corpus.

    ``vocabulary`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", token_count(F.col("text"), spark, pieces).alias("n_tokens"))
