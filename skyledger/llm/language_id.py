"""Language of documents by error-correcting output codes.

Every language gets a binary codeword. One classifier over letter trigrams
predicts each bit; a text's language is the codeword with the smallest loss,
where confident bits weigh more. Wrong bits are corrected as long as the true
codeword stays the nearest, and two codewords at similar distance mark the text
as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.samples import may_learn_from
from skyledger.llm.words import FOLDED, chunks, text_bytes
from skyledger.sources import table_path

#: Hash buckets of letter trigrams; bucket 0 holds what is not one.
BUCKETS = 1 << 15
#: A text's mean surprise is taken over so many trigrams more than it has, since few say little.
UNSURPRISING = 30
UNDETERMINED = "und"
#: Surprise beyond that of 99.9% of held-out texts at which a text fits no language: trigrams e times as rare.
MARGIN = 1.0


@dataclass
class LanguageModel:
    """Languages, their codewords (+1/-1 per bit), each bit classifier's trigram weights, and how rare trigrams are.

    ``surprise`` is a trigram's negative log share in each language, less the language's mean.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    surprise: np.ndarray | None = None


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte; digits and punctuation count as gaps between words."""
    folded = FOLDED[data].astype(np.uint32)
    folded[(data >= 0x30) & (data <= 0x39)] = 0
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    folded[accented] += 32
    buckets = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
        buckets[:-2] = np.where(folded[1:-1] > 0, (code * np.uint32(2654435761) >> np.uint32(17)) % (BUCKETS - 1) + 1, 0)
    ends = offsets[1:][np.diff(offsets) > 0]
    buckets[ends - 1] = 0
    buckets[np.maximum(ends - 2, 0)] = 0
    return buckets


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1/-1 per language; up to 7 languages use every possible split once."""
    if n <= 7:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    bits = int(10 * np.ceil(np.log2(n)))
    draws = np.random.default_rng(seed).choice([-1, 1], (64, n, bits))
    apart = [(bits - (d @ d.T - 2 * bits * np.eye(n)).max()) for d in draws]
    best = draws[int(np.argmax(apart))]
    return best[:, np.abs(best.sum(axis=0)) < n]


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, at = batch.column("lang").to_pylist(), 0
        for texts in chunks(batch.column("text")):
            data, offsets = text_bytes(texts)
            found = trigrams(data, offsets)
            for i, (start, stop) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                if stop > start:
                    total = totals.setdefault(langs[at + i], np.zeros(BUCKETS, np.int64))
                    total += np.bincount(found[start:stop], minlength=BUCKETS)
            at += len(texts)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": total[used]})


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Classifiers from all documents with a non-null ``text`` and ``lang``.

    A bit's classifier weighs each trigram by how much more often the languages
    whose bit is set use it. Languages count alike, whatever their number of documents.
    """
    table = (docs.filter("text is not null and lang is not null").select(F.col("lang").cast("string"), "text")
             .mapInArrow(_trigram_counts, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, ([place[x] for x in names], table.column("bucket").to_numpy()), table.column("n").to_numpy())
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.array([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T])
    weights = weights.reshape(-1, BUCKETS)
    weights[:, 0] = 0
    surprise = -np.log(shares)
    surprise -= (shares * surprise)[:, 1:].sum(axis=1, keepdims=True) / shares[:, 1:].sum(axis=1, keepdims=True)
    surprise[:, 0] = 0
    return LanguageModel(languages, codes, weights.astype(np.float32), surprise.astype(np.float32))


def decode(model: LanguageModel, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row of predicted bits, and its share of the total belief."""
    if not len(model.languages):
        return np.full(len(bits), -1), np.zeros(len(bits))
    loss = np.logaddexp(0, -bits[:, None, :] * model.codewords[None]).sum(axis=2)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / belief.sum(axis=1)


def language(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """Predicted ``lang``, its ``score`` from 0 to 1, whether the text is ``ambiguous``, and its ``surprise``.

    ``surprise`` tells how much rarer the text's trigrams are in that language than usual.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(vars(model))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_()), ("surprise", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean,surprise:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model, parts = LanguageModel(**shared.value), []
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        for part in chunks(texts):
            data, offsets = text_bytes(part)
            found = trigrams(data, offsets)
            filled = np.flatnonzero(np.diff(offsets) > 0)
            bits = np.zeros((len(part), len(model.weights)))
            if len(filled):
                starts = offsets[filled]
                n = np.add.reduceat((found > 0).astype(np.int64), starts)
                for k, weights in enumerate(model.weights):
                    bits[filled, k] = np.add.reduceat(weights[found], starts, dtype=np.float64) / np.sqrt(np.maximum(n, 1))
            best, score = decode(model, bits)
            surprise = np.zeros(len(part))
            if len(filled) and model.languages:
                each = model.surprise[np.repeat(best, np.diff(offsets)), found]
                surprise[filled] = np.add.reduceat(each, starts, dtype=np.float64) / (n + UNSURPRISING)
            parts.append(pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score), pa.array(score < 0.6), pa.array(surprise)],
                names=["lang", "score", "ambiguous", "surprise"]).cast(kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"),
                       F.lit(0.0).alias("surprise"))
    return F.when(lettered, predict(text)).otherwise(nothing)


def with_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose text is in a language that can be told; others have no letter or fit none.

    The languages are learned from three quarters of the documents that have a
    ``lang``. A text fits none if it is clearly more surprising than those of the
    other quarter, whose surprise is counted in steps of a thousandth. If no
    language can be learned, all texts with a letter stay.
    """
    learns = F.pmod(F.xxhash64("text"), F.lit(4)) != 2
    model = learn_languages(docs.filter(learns))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language(F.col("text"), docs.sparkSession, model)
    usual = (docs.filter(~learns & F.col("lang").isNotNull()).groupBy(F.round(found["surprise"], 3).alias("surprise")).count()
             .agg(F.percentile("surprise", F.lit(0.999), F.col("count"))).first()[0])
    limit = math.inf if usual is None else max(usual, 0.0) + MARGIN
    return docs.filter((found["lang"] != UNDETERMINED) & (found["surprise"] <= limit))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(docs.filter(may_learn_from(F.col("doc_id"))))
    return (docs.select("doc_id", (~may_learn_from(F.col("doc_id"))).alias("held_out"),
                        language(F.col("text"), spark, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))
