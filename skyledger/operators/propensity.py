"""How likely a passenger-leg is to have an outcome, from what is known before departure.

All attributes are categories with few values, so past passenger-legs reduce to
one weighted row per combination of them. A logistic regression learns from that
small table, whatever the number of passenger-legs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.operators.ancillary import PASSENGER_LEG_KEYS, booked_passenger_legs

ATTRIBUTES = ["fare_family", "traveller_type", "loyalty_tier", "earlier_fees", "checked_in"]


def passenger_legs_with_details(pnr: DataFrame, details: DataFrame) -> DataFrame:
    """Booked passenger-legs with their attributes as categories; a missing one is a category too.

    Of several detail rows of one passenger-leg, the one with the smallest values counts.
    """
    known = details.groupBy(*PASSENGER_LEG_KEYS).agg(F.min(F.struct(
        "fare_family", "traveller_type", "loyalty_tier",
        F.least("fees_last_year", F.when(F.col("fees_last_year").isNotNull(), 5)).cast("string").alias("earlier_fees"),
        F.col("checkin_hours").isNotNull().cast("string").alias("checked_in"))).alias("known")).select(*PASSENGER_LEG_KEYS, "known.*")
    return booked_passenger_legs(pnr).join(known, PASSENGER_LEG_KEYS, "left").fillna("unknown", ATTRIBUTES)


def learn_outcome(legs: DataFrame, outcome: Column) -> PipelineModel:
    """A model of how the attributes bear on ``outcome``, a boolean column of ``legs``."""
    counted = legs.groupBy(*ATTRIBUTES, outcome.cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    places, flags = [f"{a}_place" for a in ATTRIBUTES], [f"{a}_flags" for a in ATTRIBUTES]
    return Pipeline(stages=[
        StringIndexer(inputCols=ATTRIBUTES, outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=flags),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4),
    ]).fit(counted.repartition(1))


def probability(model: PipelineModel, legs: DataFrame, name: str) -> DataFrame:
    """``legs`` with the outcome's probability as column ``name``."""
    return model.transform(legs).select(*legs.columns, F.element_at(vector_to_array("probability"), 2).alias(name))


def calibration(scored: DataFrame, score: str, outcome: Column) -> DataFrame:
    """Expected and actual outcomes per departure month and tenth of its scores.

    Tenths have equal sizes; equal scores are told apart by passenger-leg.
    Scores take few values, so rows are ranked within their month and score,
    and what lies below comes from a count per score: no month is sorted in one task.
    """
    month = [F.year("departure_date").alias("dep_year"), F.month("departure_date").alias("dep_month")]
    rows = scored.select(*month, F.col(score).alias("score"), outcome.cast("int").alias("outcome"), *PASSENGER_LEG_KEYS)
    months = Window.partitionBy("dep_year", "dep_month")
    below = months.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("dep_year", "dep_month", "score").agg(F.count(F.lit(1)).alias("n")).select(
        "dep_year", "dep_month", "score", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("below"), F.sum("n").over(months).alias("all"))
    alike = Window.partitionBy("dep_year", "dep_month", "score").orderBy(*PASSENGER_LEG_KEYS)
    placed = rows.withColumn("place", F.row_number().over(alike)).join(counts, ["dep_year", "dep_month", "score"])
    tenth = (F.expr("(10 * (below + place - 1)) div all") + 1).cast("int")
    return placed.groupBy("dep_year", "dep_month", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("score").alias("predicted"), F.sum("outcome").alias("not_flown"))
