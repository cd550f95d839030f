"""Mixing sources to target weights by minimum-cost flow.

Documents that belong to the same set of sources are interchangeable, so they
are aggregated into one pattern. Each pattern offers its words once for free and
again at a price that rises with every repetition; the cheapest flow fills the
sources' quotas. Only then are single documents chosen, by a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.stages import all_columns, numbered, settled
from skyledger.sources import table_path

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5,
                   most_times: int = 2) -> dict[str | None, float]:
    """Words each source should give.

    Sources by code point, null last, weigh ``weights`` in turn and share
    ``total`` times all words. No target exceeds ``most_times`` the source's
    size; what is cut off goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, targets, open_ = total * sum(sizes.values()), {}, set(order)
    while open_:
        share = left / sum(weight[name] for name in open_)
        full = [name for name in order if name in open_ and share * weight[name] > most_times * sizes[name]]
        for name in full or sorted(open_, key=order.index):
            targets[name] = float(most_times * sizes[name] if full else share * weight[name])
            open_.remove(name)
            left -= targets[name]
    return targets


def cheapest_flow(offers: dict[tuple, int], quotas: dict[str | None, int], most_times: int = 2) -> dict[tuple, dict]:
    """Words that each membership pattern sends to each of its sources.

    ``offers`` has the words of each pattern, a tuple of sources. A pattern's
    n-th repetition costs more than any before, so quotas are filled by first
    uses as far as any routing allows, then by second uses, and so on.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in offers}
    members: dict[str | None, list[tuple]] = {}
    for pattern in offers:
        for source in pattern:
            members.setdefault(source, []).append(pattern)
    need = dict(quotas)
    for _ in range(most_times):
        spare = dict(offers)
        for pattern in offers:
            while spare[pattern] and (path := _open_path(pattern, flow, members, need)):
                amount = min(spare[pattern], need[path[-1]], *(flow[path[i]][path[i - 1]] for i in range(2, len(path), 2)))
                for i in range(0, len(path) - 1, 2):
                    flow[path[i]][path[i + 1]] += amount
                    if i:
                        flow[path[i]][path[i - 1]] -= amount
                spare[pattern] -= amount
                need[path[-1]] -= amount
    return flow


def _open_path(pattern: tuple, flow: dict, members: dict, need: dict) -> list | None:
    """Shortest way from a pattern to a source that lacks words, moving other patterns' words if needed."""
    came, queue = {pattern: None}, deque([pattern])
    while queue:
        at = queue.popleft()
        for source in at:
            if ("source", source) in came:
                continue
            came["source", source] = at
            if need.get(source, 0) > 0:
                path, step = [source], at
                while step is not None:
                    path.append(step)
                    back = came[step]
                    if back is not None:
                        path.append(back)
                        step = came["source", back]
                    else:
                        step = None
                return path[::-1]
            for other in members[source]:
                if other not in came and flow[other][source] > 0:
                    came[other] = source
                    queue.append(other)
    return None


def _quotas(shares: dict[str, tuple[int, float]]):
    """Task function: how many documents of each size and cell are taken once more than the others.

    Goes from long to short documents and carries what rounding leaves to the
    next cell, so every length is taken alike and the sum meets the target.
    """
    def run(pattern: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        share, carried, chosen = shares[pattern[0]][1], 0.0, []
        cells = cells.sort_values(["size", "cell"], ascending=[False, True])
        for size, n in zip(cells["size"].tolist(), cells["n"].tolist()):
            wanted = share * size * n + carried
            chosen.append(min(n, max(0, round(wanted / size))) if size else 0)
            carried = wanted - chosen[-1] * size
        return cells.assign(chosen=chosen)[["pattern", "size", "cell", "chosen"]]

    return run


def mix_documents(docs: DataFrame, targets: dict[str | None, float], most_times: int = 2, seed: int = 0,
                  key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``sources``, ``size``, ``times``.

    ``docs`` has ``doc_id``, ``size`` in words and ``sources``, an array of the
    sources a document belongs to (a null source is one of its own). Documents
    are taken whole, at most ``most_times`` times. The choice depends on ``seed``
    and ``doc_id`` alone. The driver holds one number per set of sources that
    occurs together and per source. Every row counts as a document of its own, also
    one that repeats a ``doc_id`` or has none; ``key`` names a column that tells such
    rows apart and is given in place of ``doc_id``.
    """
    keyed = docs.select(key, "size", F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("of"))).alias("pattern"),
                        "sources", F.xxhash64(F.lit(seed), "doc_id").alias("order"))
    totals = keyed.groupBy("pattern").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")).collect()
    offers = {tuple(dict.fromkeys(row.sources)): int(row.words) for row in totals}
    flow = cheapest_flow(offers, {name: round(target) for name, target in targets.items()}, most_times)
    shares = {}
    for row in totals:
        sent = sum(flow[tuple(dict.fromkeys(row.sources))].values())
        times, rest = divmod(sent, row.words) if row.words else (1, 0)
        shares[row.pattern] = (int(times), rest / row.words if row.words else 0.0)
    if not shares:
        return keyed.select(key, "sources", "size", F.lit(0).alias("times"))
    keyed = keyed.withColumn("cell", F.pmod("order", F.lit(16)))
    chosen = (keyed.groupBy("pattern", "size", "cell").agg(F.count("*").alias("n"))
              .groupBy("pattern").applyInPandas(_quotas(shares), "pattern string, size long, cell long, chosen long"))
    base = F.create_map(*(F.lit(x) for pattern, (times, _) in shares.items() for x in (pattern, times)))
    rank = F.expr(f"row_number() over (partition by pattern, size, cell order by order, {key})")
    return (keyed.withColumn("rank", rank).join(chosen, ["pattern", "size", "cell"])
            .select(key, "sources", "size", (F.element_at(base, F.col("pattern")) + (F.col("rank") <= F.col("chosen")).cast("int")).alias("times")))


def sized(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``source``, number of words and ``others`` of each document; a null text has no words."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return settled(docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size"), *others))


def source_sizes(sizes: DataFrame) -> dict[str | None, int]:
    return {row.source: row.words for row in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Every row counts as a document of its own, also one that repeats a ``doc_id`` or has none.
    """
    rows, row = numbered(docs)
    sizes = sized(rows, row)
    taken = mix_documents(sizes.withColumn("sources", F.array("source")), source_targets(source_sizes(sizes)), key=row)
    repeats = taken.filter("times > 0").select(row, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("n"))
    return rows.join(repeats.select(row), row).select(all_columns(docs))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus, with its source's size and target."""
    sizes = sized(spark.read.parquet(table_path(data_dir, "documents")))
    totals = source_sizes(sizes)
    targets = source_targets(totals)
    taken = mix_documents(sizes.withColumn("sources", F.array("source")), targets)
    sources = spark.createDataFrame([(name, int(size), targets[name]) for name, size in totals.items()],
                                    "name string, source_size long, target double")
    return (taken.withColumn("taken", F.col("size") * F.col("times"))
            .join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken"))
