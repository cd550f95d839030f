"""Screening sold segments: which rows a report shouldn't take as they are, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skyledger.operators.chance import split_by_chance
from skyledger.rules import SALES_DOCUMENT_TYPES

ROUTING = r"^[A-Z]{3}(-[A-Z]{3})+\z"
#: Copies of one row that a task writes together.
COPIES = 10_000


def row_faults(types=SALES_DOCUMENT_TYPES) -> Column:
    """Array of the faults a sold segment has by itself: document, ticket, routing, segment."""
    document, routing = F.col("document_type"), F.col("routing")
    origin, dest = F.col("segment_origin"), F.col("segment_dest")
    readable = F.coalesce(routing.rlike(ROUTING), F.lit(False))
    dash = F.lit("-")
    flown = (F.length(origin) == 3) & (F.length(dest) == 3) & F.contains(
        F.concat(dash, routing, dash), F.concat(dash, origin, dash, dest, dash))
    faults = {
        "document": ~document.isin(*types) & F.upper(F.trim(document)).isin(*types),
        "ticket": F.col("ticket_no").isNull(),
        "routing": ~readable,
        "segment": origin.isNull() | dest.isNull() | (readable & ~flown),
    }
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in faults.items()]))


def judged(segments: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Each different row once, with its number of copies ``_n`` and its own faults as ``reasons``.

    Only digests of all rows are shuffled, and then the rows whose digest occurs
    more than once. These are compared in all columns. ``corrections`` are further
    rows, with their former values as ``old``; they are compared along with the
    others and aren't copies, so ``_n`` is 0 for a row that only they hold.
    """
    columns = segments.columns
    digest = F.xxhash64(*columns)
    alike = segments.select(digest.alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    if corrections is not None:
        alike = alike.select("_digest").unionByName(corrections.select(digest.alias("_digest")))
    perhaps, single = split_by_chance(segments.withColumn("_digest", digest), "_digest", alike)
    rows = perhaps.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    if corrections is not None:
        rows = (rows.unionByName(corrections.withColumn("_n", F.lit(0).cast("bigint")), allowMissingColumns=True)
                .groupBy(*columns).agg(F.sum("_n").alias("_n"), F.min("old").alias("old")))
    single = single.select(*columns, F.lit(1).cast("bigint").alias("_n"))
    return single.unionByName(rows, allowMissingColumns=True).withColumn("reasons", row_faults())


def screen(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected rows with all their ``reasons``; together they are the input.

    Equal rows are counted, not compared: the first of them is judged by its
    own faults and all others are repeats as well. Copies are written out in
    blocks, so a row repeated without end is spread over many tasks.
    """
    rows = judged(segments)
    accepted = rows.where(F.size("reasons") == 0).select(*segments.columns)
    first = rows.where(F.size("reasons") > 0).select(*segments.columns, "reasons")
    blocks = (rows.where("_n > 1").withColumn("reasons", F.concat(F.array(F.lit("repeat")), "reasons"))
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 2) / COPIES)))))
    size = F.least(F.col("_n") - 1 - F.col("_block") * COPIES, F.lit(COPIES)).cast("int")
    repeats = (blocks.repartition("ticket_no", "_block").withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
               .select(*segments.columns, "reasons"))
    return accepted, first.unionByName(repeats)


OLD = ["document_type", "routing", "segment_origin", "segment_dest"]


def corrected(segments: DataFrame) -> DataFrame:
    """Accepted rows and those whose faults have one certain remedy, each once: all columns and ``old_`` ones.

    In this order: a document type is trimmed and upper-cased; an unreadable
    routing becomes the only readable one of its ticket, or else the only
    airport pair of the ticket; a missing airport becomes the only one that stands
    next to the other in the routing. Rows that still have a fault are left out.
    The ``old_`` columns hold what was stored in corrected rows and are all null in
    accepted ones, for which ``corrected`` is false. Of corrected rows that became
    equal, the one with the smallest old values stays, and none that equals an accepted row.
    """
    readable = F.when(F.col("routing").rlike(ROUTING), F.col("routing"))
    one = lambda column: F.when((F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column)), F.min(column))
    ticketed = segments.where(F.col("ticket_no").isNotNull())
    faulty = ticketed.withColumn("reasons", row_faults()).where(F.size("reasons") > 0)
    of_faulty, _ = split_by_chance(ticketed.select("ticket_no", *OLD[1:]), "ticket_no", faulty)
    tickets = of_faulty.groupBy("ticket_no").agg(
        F.min(readable).alias("_least"), F.max(readable).alias("_greatest"),
        F.concat_ws("-", one(F.col("segment_origin")), one(F.col("segment_dest"))).alias("_pair"))
    known = F.when(F.col("_least") == F.col("_greatest"), F.col("_least")).when(
        F.col("_least").isNull() & F.col("_pair").contains("-"), F.col("_pair"))
    has = lambda fault: F.array_contains("reasons", fault)
    codes = F.split("routing", "-")
    legs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("src"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("dst"))
    only = lambda found: F.when(F.size(F.array_distinct(found)) == 1, found[0])
    before = only(F.transform(F.filter(legs, lambda leg: leg["dst"] == F.col("segment_dest")), lambda leg: leg["src"]))
    after = only(F.transform(F.filter(legs, lambda leg: leg["src"] == F.col("segment_origin")), lambda leg: leg["dst"]))
    mended = (
        faulty.join(tickets, "ticket_no").withColumns({f"old_{name}": F.col(name) for name in OLD})
        .withColumns({"document_type": F.when(has("document"), F.upper(F.trim("document_type"))).otherwise(F.col("document_type")),
                      "routing": F.when(has("routing"), F.coalesce(known, "routing")).otherwise(F.col("routing"))})
        .withColumns({"segment_origin": F.coalesce("segment_origin", before), "segment_dest": F.coalesce("segment_dest", after)})
        .where(F.size(row_faults()) == 0))
    mended = mended.select(*segments.columns, F.struct(*[f"old_{name}" for name in OLD]).alias("old"))
    every = judged(segments, mended).where(F.size("reasons") == 0).withColumn("corrected", F.col("_n") == 0)
    return every.select(*segments.columns, "corrected", *[F.when(F.col("corrected"), F.col(f"old.old_{name}")).alias(f"old_{name}") for name in OLD])
