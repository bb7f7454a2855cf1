"""Pricing metered usage with effective-dated list prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import utc_instant

# A quantity, decimal(18,6), times a price of 18 fractional digits needs more
# than the 38 digits of a decimal.  The price is therefore split after its 12th
# digit and both products are exact.  A price of 10^7 or more fails the cast.
PRICE_HEAD = T.DecimalType(19, 12)
PRICE_TAIL = T.DecimalType(18, 18)
COST = T.DecimalType(38, 18)
DBUS = T.DecimalType(38, 6)


def exact_cost(quantity: Column, price: Column) -> Column:
    """Quantity times price, to 18 fractional digits."""
    # One digit less than the widest decimal leaves room for sums without loss.
    part, whole = T.DecimalType(37, 18), price.cast(T.DecimalType(25, 18))
    head = whole.cast(PRICE_HEAD)
    tail = (whole - head).cast(PRICE_TAIL)
    return ((quantity * head).cast(part) + (quantity * tail).cast(part)).cast(COST)


def _effective_price(prices: DataFrame):
    """``pricing.effective_list.default``, null when the field is missing."""
    pricing = prices.schema["pricing"].dataType
    if isinstance(pricing, T.StructType) and "effective_list" in pricing.fieldNames():
        inner = pricing["effective_list"].dataType
        if isinstance(inner, T.StructType) and "default" in inner.fieldNames():
            return F.col("pricing.effective_list.default").cast(T.DecimalType(38, 18))
    return F.lit(None).cast(T.DecimalType(38, 18))


def normalize_prices(prices: DataFrame, as_of: dt.date, currency: str | None = "USD") -> DataFrame:
    """Price intervals of one currency with the effective list price as
    ``unit_px``; open intervals end at ``as_of + 1 day`` 00:00 UTC."""
    if currency is not None:
        prices = prices.where(F.col("currency_code") == F.lit(currency))
    end = utc_instant(as_of + dt.timedelta(days=1))
    return prices.select(
        "sku_name", "usage_unit", "price_start_time",
        F.coalesce(F.col("price_end_time"), end).alias("price_end_time"),
        _effective_price(prices).alias("unit_px"),
    )


def current_prices(prices: DataFrame, currency: str | None = None) -> DataFrame:
    """Open-ended price rows (the current rate), in any currency by default."""
    p = prices.where(F.col("price_end_time").isNull())
    if currency is not None:
        p = p.where(F.col("currency_code") == F.lit(currency))
    return p.select("sku_name", "usage_unit", _effective_price(prices).alias("unit_px"))


# Columns that pricing adds.
PRICE_COLUMNS = ["price_start_time", "unit_px", "is_priced", "cost"]


def is_priced(usage: DataFrame) -> bool:
    """True for usage that was stored with its price, one row per record and matching interval."""
    return set(PRICE_COLUMNS) <= set(usage.columns)


def price_usage(usage: DataFrame, prices: DataFrame, bounds: str = "closed") -> DataFrame:
    """Left interval join of usage to normalized prices on SKU and unit.

    ``bounds='closed'`` matches ``start <= usage_end_time <= end`` so a record
    ending on a price change matches both intervals and is counted twice;
    ``'half_open'`` matches ``start < usage_end_time <= end``.  Adds
    ``price_start_time``, ``unit_px`` (raw), ``is_priced`` (an interval
    matched) and ``cost`` = quantity x price with a missing price as 0,
    exact as ``decimal(38,18)``.

    While the price list is small, Spark broadcasts it, and the usage side is
    not shuffled.
    """
    p = prices.select(
        F.col("sku_name").alias("_p_sku"), F.col("usage_unit").alias("_p_unit"),
        "price_start_time", F.col("price_end_time").alias("_p_end"), "unit_px")
    end = usage["usage_end_time"]
    if bounds == "closed":
        lower = p["price_start_time"] <= end
    elif bounds == "half_open":
        lower = p["price_start_time"] < end
    else:
        raise ValueError(f"bounds must be 'closed' or 'half_open', not {bounds!r}")
    cond = ((usage["sku_name"] == p["_p_sku"]) & (usage["usage_unit"] == p["_p_unit"])
            & lower & (end <= p["_p_end"]))
    joined = usage.join(p, cond, "left")
    price = F.coalesce(F.col("unit_px"), F.lit(0)).cast(COST)
    return (joined.withColumns({"is_priced": F.col("_p_sku").isNotNull(),
                                "cost": exact_cost(F.col("usage_quantity"), price)})
            .drop("_p_sku", "_p_unit", "_p_end"))


def price_at_current_rate(usage: DataFrame, prices: DataFrame, currency: str | None = None) -> DataFrame:
    """Inner equi-join of usage to open-ended (current) prices on SKU and
    unit, adding the exact ``cost``.  Every currency matches unless one is
    given, so a SKU priced in two currencies counts twice."""
    p = current_prices(prices, currency)
    j = usage.join(p, ["sku_name", "usage_unit"], "inner")
    return j.withColumn("cost", exact_cost(F.col("usage_quantity"), F.col("unit_px").cast(COST)))


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Periods in which the unit price differs between two normalized price lists:
    sku_name, usage_unit, changed_from, changed_to (both inclusive), change.

    Where intervals overlap, their prices add up, as they do in ``price_usage``.
    Each interval adds its price when it begins and takes it back one microsecond
    after it ends, with the opposite sign for the older list; the running sum is by
    how much the price changed.  The window holds the intervals of one SKU.
    """
    px = F.coalesce(F.col("unit_px"), F.lit(0)).cast(T.DecimalType(27, 18))
    tick = F.expr("INTERVAL 0.000001 SECOND")
    step = lambda at, change: F.struct(at.alias("at"), change.cast(T.DecimalType(27, 18)).alias("px"))
    steps = lambda prices, px: prices.where("price_end_time >= price_start_time").select(
        "sku_name", "usage_unit", F.explode(F.array(step(F.col("price_start_time"), px), step(F.col("price_end_time") + tick, -px))).alias("s"))
    own = Window.partitionBy("sku_name", "usage_unit").orderBy("changed_from")
    return (steps(after, px).unionByName(steps(before, -px))
            .groupBy("sku_name", "usage_unit", F.col("s.at").alias("changed_from")).agg(F.sum("s.px").alias("px"))
            .select("sku_name", "usage_unit", "changed_from", (F.lead("changed_from").over(own) - tick).alias("changed_to"), F.sum("px").over(own).alias("change"))
            .where("change <> 0"))


def repriced_days(usage: DataFrame, changes: DataFrame, day: Column) -> list[dt.date]:
    """The distinct ``day`` values of usage records whose unit price the given
    ``price_changes`` alter; row groups outside the changed periods are not read."""
    first, last = changes.agg(F.min("changed_from"), F.max("changed_to")).first()
    if first is None:
        return []
    end = F.col("usage_end_time")
    hit = usage.where(end.between(F.lit(first), F.lit(last))).join(changes, ["sku_name", "usage_unit"]).where(end.between(F.col("changed_from"), F.col("changed_to")))
    return sorted(r[0] for r in hit.select(day).distinct().collect())
