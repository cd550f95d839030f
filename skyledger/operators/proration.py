"""Sharing amounts so that the shares add up to the last unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.functions import net_of_tax, to_money
from skyledger.operators.lookups import spread_nulls


def share(amount: Column, parts: Column, place: Column) -> Column:
    """The share of part number ``place`` (from 1) when ``amount`` is split equally over ``parts``.

    Shares are whole units of 0.0001; what can't be split equally goes to the
    first parts, one unit each. Null stays null.
    """
    units = (amount * 10_000).cast("bigint")
    left_over = F.pmod(units, parts)
    each = ((units - left_over) / parts.cast("decimal(18,0)")).cast("decimal(38,0)")
    return ((each + (place <= left_over).cast("int")).cast("decimal(30,4)") / 10_000).cast("decimal(38,4)")


def revenue_by_leg(vouchers: DataFrame, books: DataFrame, flown: DataFrame) -> DataFrame:
    """Each book's price shared over its vouchers, and each voucher's share over the distinct legs flown on it.

    ``vouchers`` comes from ``voucher_dates``, ``flown`` from ``flown_legs``;
    ``books`` has one row per ``record_locator`` with ``cop``, ``usd`` and
    ``market``. A voucher without legs, used or not, keeps its share in a row
    without leg. Larger shares go first by ``voucher_id``, then by departure
    and leg. The net amounts are shared by the same rule from the book's net price.
    """
    priced = books.select(
        F.col("record_locator").alias("cuponera"), "market", F.col("cop").alias("cop_sales"), F.col("usd").alias("usd_sales"),
        to_money(net_of_tax(F.col("cop"), F.col("market"))).alias("cop_net"),
        to_money(net_of_tax(F.col("usd"), F.col("market"))).alias("usd_net"))
    amounts = ["cop_sales", "usd_sales", "cop_net", "usd_net"]

    def shared(rows: DataFrame, whole: list[str], order: list[Column]) -> DataFrame:
        group = Window.partitionBy(*whole)
        placed = rows.withColumns({"_parts": F.count(F.lit(1)).over(group), "_place": F.row_number().over(group.orderBy(*order))})
        return placed.withColumns({name: share(F.col(name), F.col("_parts"), F.col("_place")) for name in amounts})

    per_voucher = shared(vouchers.select(F.col("record_locator").alias("cuponera"), "voucher_id", "record_locator_redimido")
                         .join(priced, "cuponera"), ["cuponera"], [F.col("voucher_id")])
    legs = flown.select(F.col("record_locator").alias("_booking"), "departure_date", "leg").distinct()
    coupon = spread_nulls(F.col("record_locator_redimido"), F.col("voucher_id"))
    per_leg = shared(per_voucher.join(legs, coupon == F.col("_booking"), "left"), ["cuponera", "voucher_id"],
                     [F.col("departure_date").asc_nulls_first(), F.col("leg").asc_nulls_first()])
    return per_leg.select("cuponera", "voucher_id", "market", "departure_date", "leg", *amounts)
