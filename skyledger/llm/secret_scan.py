"""Finding secrets with a trigram index.

Each rule's regular expression is turned into a Boolean query over the
trigrams that every match must contain. The trigrams of a batch of texts are
indexed, the query's postings are intersected, and only the texts left are
searched with the expression itself. A rule without mandatory trigrams
searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.words import chunks, text_bytes
from skyledger.sources import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


def either_case(text: str) -> str:
    """Pattern with each ASCII letter replaced by a class of both its cases."""
    return re.sub("[a-z]", lambda letter: f"[{letter[0].upper()}{letter[0]}]", text)


BASE_RULES = [
    Rule("assign", "(" + either_case("password|passwd|secret|token|api_?key")
         + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]+", 0, 16),
]
#: Formats that their issuers publish: private key files, code host tokens and signed web tokens.
#: A web token begins where no letter of one stands before it, so that long runs are read once.
MORE_RULES = [
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", "gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]
RULES = [*BASE_RULES, *MORE_RULES]

#: Strings followed exactly while deriving a query; beyond, their trigrams so far become conditions.
_MOST_STRINGS = 64
#: A query is a list of conditions that must all hold; each lists sets of trigrams of which one must occur.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of ``pattern`` contains; [] if none are mandatory."""
    strings, query = _strings(_parser.parse(pattern))
    return query + _conditions(strings)


def _conditions(strings: set[str]) -> Query:
    """One of ``strings`` occurs: no condition if one is too short for a trigram."""
    sets = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in strings}
    return [] if frozenset() in sets else [sorted(sets, key=sorted)]


def _strings(parsed) -> tuple[set[str], Query]:
    """Strings one of which ends a match of ``parsed``, and the conditions found before them."""
    strings, query = {""}, []
    for op, value in parsed:
        options = _options(op, value)
        if options is not None and len(options) * len(strings) <= _MOST_STRINGS:
            strings = {a + b for a, b in product(strings, options)}
            continue
        query += _conditions(strings)
        strings = {""}
        if op is ops.SUBPATTERN:
            query += trigram_conditions(value[3])
        elif op is ops.MAX_REPEAT and value[0]:
            query += trigram_conditions(value[2])
    return strings, query


def trigram_conditions(parsed) -> Query:
    strings, query = _strings(parsed)
    return query + _conditions(strings)


def _options(op, value) -> set[str] | None:
    """All strings in lower case that a part of a pattern can match, if they are few."""
    if op is ops.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if op is ops.IN and all(kind is ops.LITERAL and code < 128 for kind, code in value):
        return {chr(code).lower() for _, code in value}
    if op is ops.MAX_REPEAT and value[1] == 1 and value[0] in (0, 1):
        inner = _exact(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if op is ops.SUBPATTERN:
        return _exact(value[3])
    if op is ops.BRANCH:
        branches = [_exact(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    return None


def _exact(parsed) -> set[str] | None:
    strings = {""}
    for op, value in parsed:
        options = _options(op, value)
        if options is None or len(options) * len(strings) > _MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, options)}
    return strings


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


def index_trigrams(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Postings: for each trigram marked in ``wanted``, which texts contain it in either case."""
    data, offsets = text_bytes(texts)
    lower = data.astype(np.uint32)
    lower[(data >= 65) & (data <= 90)] += 32
    codes = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
    places = np.flatnonzero(wanted[codes])
    rows = np.searchsorted(offsets, places, "right") - 1
    within = places + 3 <= offsets[rows + 1]
    codes, rows = codes[places[within]], rows[within]
    postings = {}
    for code in np.unique(codes).tolist():
        postings[code] = np.zeros(len(texts), bool)
        postings[code][rows[codes == code]] = True
    return postings


def candidates(query: Query, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
    """Which texts satisfy ``query``."""
    nowhere, left = np.zeros(n, bool), np.ones(n, bool)
    for condition in query:
        left &= np.any([np.all([postings.get(_code(t), nowhere) for t in trigrams], axis=0) for trigrams in condition], axis=0)
    return left


def _spans(rule: Rule) -> Callable[[str], list[tuple[int, int]]]:
    """Search function of a rule: begins and ends of its matches."""
    pattern = rule.pattern
    if rule.group == 0 and re.fullmatch(r"\[[^]]+\]\+", pattern):
        pattern = f"{pattern[:-1]}{{{rule.shortest},}}"  # a run of one class: its short matches need not be listed
    find = re.compile(pattern).finditer
    return lambda text: [m.span() for m in find(text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def secrets_in(text: Column, rules: list[Rule] = RULES) -> Column:
    """Secrets in each text: kind, start and end in characters, end exclusive.

    Matches of one rule don't overlap; they are ordered by start, then by the
    order of ``rules``. A null or empty text has none.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        wanted = np.zeros(1 << 24, bool)
        wanted[[_code(t) for query in queries for condition in query for trigrams in condition for t in trigrams]] = True
        search, found = [_spans(rule) for rule in rules], []
        for part in chunks(texts, 8 << 20):
            postings = index_trigrams(part, wanted)
            left = np.array([candidates(query, postings, len(part)) for query in queries])
            for i, value in enumerate(part):
                text = value.as_py() or ""
                spans = [(start, k, end) for k in np.flatnonzero(left[:, i]).tolist() for start, end in search[k](text)]
                found.append([{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in sorted(spans)])
        return pa.array(found, pa.list_(span))

    return find(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus: counts by kind, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))

    return (docs.select("doc_id", secrets_in(F.col("text")).alias("found"))
            .select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
                    F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")))
