"""Toxicity of documents by a support vector machine over a subsequence string kernel.

Two words are similar if they share subsequences of four letters; each letter
skipped inside a subsequence lowers its weight, so "idxiot" and "i.d.i.o.t"
stay close to "idiot". Words of under four letters have no subsequence and never
make a text toxic. The kernel is approximated by its values at landmark
words (Nystroem). The machine is linear in those values, so after training all
landmarks fold into one weight per subsequence, and scoring a word means adding
the weights of its own subsequences. A document is as toxic as its worst word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.samples import label_sample, may_learn_from
from skyledger.llm.words import FOLDED, chunks, mix, text_bytes
from skyledger.sources import table_path

#: Labelled documents of each class that the machine learns from.
LEARNED_PER_LABEL = 2_000
LANDMARKS = 192
#: Clean words that the machine learns from: drawn at first, and added in each round as the worst by its scores.
CLEAN_WORDS, WORST_CLEAN_WORDS = 8_000, 3_000
#: Weight of a subsequence for each letter it skips.
DECAY = 0.5
#: Offsets of a subsequence's last letter: at most two letters are skipped.
SPANS = (3, 4, 5)
CODES = 1 << 20


@dataclass
class Letters:
    """Letters of all words as 5-bit codes, each word's begin and text, and letters left in the word from each on."""

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    left: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.codes)))


@dataclass
class ToxicityModel:
    """Weight of each subsequence, the machine's bias, and the curve from worst margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def letters_of(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Words between white space without their digits and marks; single letters in a row are one word."""
    code = FOLDED[data]
    code = np.where(code >= 0x80, np.where(code < 0xC0, 27 + code % 5, 0), np.where(code >= 0x61, code - 0x60, 0))
    gap = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word = np.cumsum(gap)
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, offsets[:-1], 1)
    row = np.cumsum(edge[:-1]) - 1
    kept = np.flatnonzero(code)
    code, word, row = code[kept], word[kept], row[kept]
    fresh = np.ones(len(kept), bool)
    fresh[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(fresh)
    single = np.diff(np.append(starts, len(kept))) == 1
    spelled = np.zeros(len(starts), bool)
    spelled[1:] = single[1:] & single[:-1] & (row[starts[1:]] == row[starts[:-1]])
    starts = starts[~spelled]
    lengths = np.diff(np.append(starts, len(kept)))
    left = (np.repeat(starts + lengths, lengths) - np.arange(len(kept))).astype(np.int32)
    return Letters(code.astype(np.uint32), starts, row[starts] if len(starts) else starts, left)


def subsequences(letters: Letters):
    """For each span of subsequences: their weight at each letter they begin at, and their codes there."""
    codes, left = letters.codes, letters.left
    first, second, third = codes << 15, codes << 10, codes << 5
    for c in SPANS:
        n = len(codes) - c
        if n > 0:
            yield (left[:n] > c) * np.float32(DECAY ** (c - 3)), [
                first[:n] | second[a:n + a] | third[b:n + b] | codes[c:] for a, b in combinations(range(1, c), 2)]


def word_sums(letters: Letters, weights: np.ndarray) -> np.ndarray:
    """Kernel of each word with the combination of words that ``weights`` stands for."""
    if not len(letters.starts):
        return np.zeros(0)
    total = np.zeros(len(letters.codes), np.float32)
    for weight, codes in subsequences(letters):
        summed = weights[codes[0]]
        for code in codes[1:]:
            summed += weights[code]
        total[:len(summed)] += summed * weight
    return np.add.reduceat(total, letters.starts) / norms(letters.lengths)


def norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequence weights, if none occurs twice.

    Words of over 30 letters are mostly repetitions; theirs is the length that
    a word has if all its subsequences are the same.
    """
    places = [(DECAY ** (c - 3), (c - 1) * (c - 2) / 2 * np.maximum(lengths - c, 0)) for c in SPANS]
    apart = np.sqrt(np.maximum(sum(weight ** 2 * n for weight, n in places), 1))
    return np.where(lengths > 30, np.maximum(sum(weight * n for weight, n in places), 1), apart)


def _picked(letters: Letters, words: np.ndarray) -> Letters:
    """Some of the words, in the given order."""
    lengths = letters.lengths[words]
    starts = np.cumsum(lengths) - lengths
    at = np.repeat(letters.starts[words] - starts, lengths) + np.arange(lengths.sum())
    return Letters(letters.codes[at], starts, letters.rows[words], letters.left[at])


def _spread(letters: Letters, amounts: np.ndarray) -> np.ndarray:
    """Weights that stand for the sum of all words times ``amounts``."""
    per_letter = np.repeat(amounts / norms(letters.lengths), letters.lengths)
    weights = np.zeros(CODES, np.float32)
    for weight, codes in subsequences(letters):
        for code in codes:
            np.add.at(weights, code, (per_letter[:len(code)] * weight).astype(np.float32))
    return weights


def family_evidence(letters: Letters, word_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic documents use a word or others that share a stem with it.

    ``word_of`` and ``toxic`` list the distinct words of each document and the
    document's label. Stems are runs of four to seven letters.
    """
    best = np.zeros(len(letters.starts))
    uses = [np.bincount(word_of[toxic == label], minlength=len(best)) for label in (0, 1)]
    documents = [max(1, int(uses[label].sum())) for label in (0, 1)]
    word = np.repeat(np.arange(len(best)), letters.lengths)
    code = letters.codes.astype(np.uint64)
    for size in range(4, 8):
        n = len(code) - size + 1
        if n <= 0:
            break
        run = np.zeros(n, np.uint64)
        for i in range(size):
            run = run << np.uint64(5) | code[i:n + i]
        run = (mix(run) >> np.uint64(43)).astype(np.int64)
        fits = letters.left[:n] >= size
        clean, bad = (np.bincount(run, uses[label][word[:n]] * fits, 1 << 21) for label in (0, 1))
        odds = np.log((bad + 0.1) / documents[1]) - np.log((clean + 0.5) / documents[0])
        odds = np.where(bad >= 3, odds * np.sqrt(np.minimum(bad, 20)), 0)[run] * fits
        np.maximum.at(best, word[:n], odds)
    return best


def fit_machine(words: Letters, labels: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of a squared-hinge machine over landmark kernel values.

    ``uses`` says in how many documents each word stands for its label; the
    most used words of either label are the landmarks.
    """
    sides = [np.flatnonzero(labels == side) for side in (1, -1)]
    landmarks = np.concatenate([side[np.argsort(-uses[side], kind="stable")[:LANDMARKS // 2]] for side in sides])
    chosen = _picked(words, landmarks)
    kernel = np.stack([word_sums(words, _spread(_picked(words, landmarks[i:i + 1]), np.ones(1)))
                       for i in range(len(landmarks))], axis=1)
    among = kernel[landmarks]
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-3 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    inputs = np.hstack([kernel @ whiten, np.ones((len(kernel), 1))])
    cost = np.minimum(uses, 3.0)
    cost /= 2 * np.where(labels > 0, cost[labels > 0].sum(), cost[labels < 0].sum())
    ridge = np.diag([1e-5] * (inputs.shape[1] - 1) + [1e-8])
    solution = np.zeros(inputs.shape[1])
    for _ in range(30):
        inside = labels * (inputs @ solution) < 1
        weighted = inputs[inside] * cost[inside, None]
        following = np.linalg.solve(ridge + weighted.T @ inputs[inside], weighted.T @ labels[inside])
        if np.allclose(following, solution, atol=1e-6):
            break
        solution = following
    return _spread(chosen, whiten @ solution[:-1]), float(solution[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = LEARNED_PER_LABEL, clean_words: int = CLEAN_WORDS,
                   worst_clean_words: int = WORST_CLEAN_WORDS) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 1, 0 or null).

    About ``per_label`` documents of each label are sampled, so few that their
    ids are broadcast and no text is shuffled. Labels belong to whole documents,
    so the machine first has to find the words that made them toxic: it starts
    from words that only toxic documents use, or whose stems they use far more
    often, then chooses each toxic document's worst word by its own scores, adds
    the worst words of clean documents and learns again. Of the clean words in
    the sample it learns from up to ``clean_words`` drawn at random and the ``worst_clean_words``
    worst of each round. A label given twice counts twice. With only one class, all documents score its share.
    """
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long"))
    sample = (docs.filter("text is not null").select("doc_id", "text")
              .join(F.broadcast(label_sample(labels, "toxic", per_label)), "doc_id")
              .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    share = labels.agg(F.avg("toxic")).first()[0]
    return fit_toxicity(sample.column("text"), sample.column("toxic").to_numpy(), share, clean_words, worst_clean_words)


def fit_toxicity(texts: pa.ChunkedArray, toxic: np.ndarray, share: float, clean_words: int = CLEAN_WORDS,
                 worst_clean_words: int = WORST_CLEAN_WORDS) -> ToxicityModel:
    """The model of ``learn_toxicity`` from a sample; ``share`` of all labelled documents are toxic."""
    nothing = ToxicityModel(np.zeros(CODES, np.float32), 0.0, 0.0, 20.0 if toxic.sum() else -20.0)
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    words, document, word_of = _distinct_words(texts)
    single = _without_copies(document, word_of, len(toxic))[document]
    document, word_of = document[single], word_of[single]
    label, size = toxic[document], len(words.starts)
    evidence = family_evidence(words, word_of, label)
    clean = np.zeros(size, bool)
    clean[word_of[label == 0]] = True
    uses_in_toxic = np.bincount(word_of[label == 1], minlength=size)
    telling = (uses_in_toxic >= max(5, 0.02 * toxic.sum())) & ~clean & (evidence > 12.0)
    scores, floor = evidence, 6.0
    weights, bias = nothing.weights, 0.0
    fixed = np.random.default_rng(11).permutation(np.flatnonzero(clean))[:clean_words]
    for _ in range(3):
        worst = np.full(len(toxic), -np.inf)
        np.maximum.at(worst, document, np.where(clean[word_of] & (label == 1), -np.inf, scores[word_of]))
        culprits = np.union1d(word_of[(label == 1) & (scores[word_of] == worst[document]) & (worst[document] > floor)],
                              np.flatnonzero(telling))
        if not len(culprits):
            break
        hard = np.flatnonzero(clean)
        hard = hard[np.argsort(-scores[hard], kind="stable")[:worst_clean_words]]
        picked = np.concatenate([culprits, np.union1d(fixed, hard)])
        fixed = np.union1d(fixed, hard)
        uses = np.ones(len(picked))
        uses[:len(culprits)] = uses_in_toxic[culprits]
        weights, bias = fit_machine(_picked(words, picked), np.where(np.arange(len(picked)) < len(culprits), 1.0, -1.0), uses)
        scores, floor = word_sums(words, weights) + bias, 0.0
    worst = np.full(len(toxic), -1.0)
    np.maximum.at(worst, document, scores[word_of])
    seen = np.unique(document)
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))[seen]
    slope, offset = _curve(np.clip(worst[seen], -2, 2), toxic[seen], weight)
    return ToxicityModel(weights, bias, slope, offset)


def _distinct_words(texts: pa.ChunkedArray) -> tuple[Letters, np.ndarray, np.ndarray]:
    """Distinct words of a sample; then the document and word of each distinct pair."""
    parts, names, rows, at, base = [], [], [], 0, np.uint64(0x9E3779B97F4A7C15)
    for part in (part for chunk in texts.chunks for part in chunks(chunk, 1 << 19)):
        letters = letters_of(*text_bytes(part))
        place = letters.lengths.repeat(letters.lengths) - letters.left
        power = np.cumprod(np.full(int(place.max(initial=0)) + 1, base))
        name = np.add.reduceat(letters.codes * power[place], letters.starts) if len(letters.starts) else np.zeros(0, np.uint64)
        long_enough = letters.lengths >= 4
        _, first = np.unique(name, return_index=True)
        parts.append((_picked(letters, first[long_enough[first]]), name[first[long_enough[first]]]))
        once = np.unique(mix(name + letters.rows.astype(np.uint64) * base), return_index=True)[1]
        once = once[long_enough[once]]
        names.append(name[once])
        rows.append(letters.rows[once] + at)
        at += len(part)
    known, first = np.unique(np.concatenate([name for _, name in parts]), return_index=True)
    lengths = np.concatenate([letters.lengths for letters, _ in parts])
    together = Letters(np.concatenate([letters.codes for letters, _ in parts]), np.cumsum(lengths) - lengths,
                       np.zeros(len(lengths), np.int64), np.concatenate([letters.left for letters, _ in parts]))
    pairs = np.unique(np.concatenate(rows) * len(known) + np.searchsorted(known, np.concatenate(names)))
    return _picked(together, first), pairs // max(len(known), 1), pairs % max(len(known), 1)


def _without_copies(document: np.ndarray, word_of: np.ndarray, n: int) -> np.ndarray:
    """Marks one of several documents with nearly the same words, whose chance words would seem telling."""
    least = np.zeros((n, 3), np.uint64)
    heads = np.flatnonzero(np.append(True, document[1:] != document[:-1]))[:len(document)]
    for i in range(3):
        least[document[heads], i] = np.minimum.reduceat(mix(word_of.astype(np.uint64) * np.uint64(3) + np.uint64(i)), heads)
    kept = np.zeros(n, bool)
    kept[np.unique(least, axis=0, return_index=True)[1]] = True
    return kept


def _curve(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve from a document's worst margin to its probability of being toxic."""
    inputs, fit = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ fit))
        slack = inputs.T @ (weight * (toxic - chance)) - 0.1 * fit
        step = np.linalg.solve((inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2), slack)
        fit = fit + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def toxicity(text: Column, spark: SparkSession, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each text is toxic; a null or empty text scores as one without a bad word."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, scores = ToxicityModel(**shared.value), []
        for part in chunks(texts):
            letters = letters_of(*text_bytes(part))
            worst = np.full(len(part), -1.0)
            if len(letters.starts):
                np.maximum.at(worst, letters.rows, word_sums(letters, model.weights) + model.bias)
            scores.append(1 / (1 + np.exp(-(np.clip(worst, -2, 2) * model.slope + model.offset))))
        return pa.array(np.concatenate(scores) if scores else np.empty(0))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = (spark.read.parquet(table_path(data_dir, "labels")).filter("toxic in (0, 1)")
              .filter(may_learn_from(F.col("doc_id"))))
    model = learn_toxicity(docs, labels)
    return (docs.select("doc_id", (~may_learn_from(F.col("doc_id"))).alias("held_out"),
                        toxicity(F.col("text"), spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
