"""Share a building's yearly costs among its owners, by living area and days owned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _owned_days(rels: DataFrame, first: dt.date, after: dt.date) -> DataFrame:
    """``unit__c``, ``owner__c`` and the days from ``start`` up to ``until`` (exclusive), without overlaps.

    Periods are cut to the year and reduced to one for each first day, so a unit and owner have at most
    as many rows as the year has days, however often a period is repeated.
    """
    start = F.greatest("start_date__c", F.lit(first))
    until = F.least(F.coalesce(F.date_add("end_date__c", 1), F.lit(after)), F.lit(after))
    known = rels.where("unit__c is not null and owner__c is not null and start_date__c is not null")
    periods = (known.select("unit__c", "owner__c", start.alias("start"), until.alias("until")).where("start < until")
               .groupBy("unit__c", "owner__c", "start").agg(F.max("until").alias("until")))
    by_start = Window.partitionBy("unit__c", "owner__c").orderBy("start")
    reached = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    rest = periods.withColumn("start", F.greatest("start", reached))
    return rest.where("start < until")


def _borne_days(owned: DataFrame, days: int) -> DataFrame:
    """``unit__c``, ``owner__c`` and the ``days`` that the owner bears: a day of several owners is split evenly.

    The number of owners changes on a few days only.  A running sum over those gives the part of
    one owner from the start of the year up to each of them; a period's part is the difference
    between its ends.  The row without an owner holds the days that nobody owned the unit.
    """
    changes = owned.select("unit__c", F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                                                        F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("unit__c", "c.day").agg(F.sum("c.change").alias("change"))
    by_day = Window.partitionBy("unit__c").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.select("unit__c", "day", F.sum("change").over(upto).alias("owners"),
                             F.datediff(F.lead("day").over(by_day), "day").alias("length"))
    owned_length = F.when(F.col("owners") > 0, F.col("length")).otherwise(0)
    part = F.when(F.col("owners") > 0, F.col("length") / F.col("owners")).otherwise(0.0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.select("unit__c", "day", owned_length.alias("length"), F.coalesce(F.sum(part).over(before), F.lit(0.0)).alias("part"))
    ends = owned.select("unit__c", "owner__c", F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(-1).alias("sign")),
                                                                 F.struct(F.col("until").alias("day"), F.lit(1).alias("sign")))).alias("e"))
    borne = (ends.select("unit__c", "owner__c", "e.day", "e.sign").join(parts, ["unit__c", "day"])
             .groupBy("unit__c", "owner__c").agg(F.sum(F.col("sign") * F.col("part")).alias("days")))
    nobody = parts.groupBy("unit__c").agg((F.lit(days) - F.sum("length")).alias("days")).where("days > 0")
    return borne.unionByName(nobody.select("unit__c", F.lit(None).cast("string").alias("owner__c"), F.col("days").cast("double").alias("days")))


def owner_cost_shares(units: DataFrame, rels: DataFrame, year: int) -> DataFrame:
    """Per building and owner: the units it bears a part of and its share of the costs of ``year``.

    A unit counts with its largest living area in the building; units without one are left out.
    Each day the area is split evenly among the unit's owners; owner null bears the days without
    any.  A building's shares sum to 1.
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    days = (after - first).days
    areas = (units.where("objekt__c is not null and id is not null and wohnflache__c > 0")
             .groupBy(F.col("objekt__c").alias("objekt_id"), F.col("id").alias("unit__c")).agg(F.max("wohnflache__c").alias("area")))
    borne = _borne_days(_owned_days(rels, first, after), days)
    parts = areas.join(borne, "unit__c", "left").select(
        "objekt_id", F.col("owner__c").alias("owner_id"), "unit__c", (F.col("area").cast("double") * F.coalesce("days", F.lit(float(days)))).alias("part"))
    totals = areas.groupBy("objekt_id").agg((F.sum("area").cast("double") * days).alias("total"))
    # a unit has one row for each owner in a building, so rows are units
    shares = parts.groupBy("objekt_id", "owner_id").agg(F.count(F.lit(1)).alias("units"), F.sum("part").alias("part"))
    return shares.join(totals, "objekt_id").select("objekt_id", "owner_id", "units", (F.col("part") / F.col("total")).alias("share"))


# Day by day, for 2024.
OWNER_COST_SHARES_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
areas AS (SELECT objekt__c, id, max(wohnflache__c)::DOUBLE AS area FROM units GROUP BY ALL HAVING max(wohnflache__c) > 0),
owned AS (SELECT DISTINCT unit__c, owner__c, day FROM owner_relationships JOIN days
          ON start_date__c <= day AND (end_date__c IS NULL OR day <= end_date__c) WHERE owner__c IS NOT NULL),
parts AS (SELECT objekt__c, id, area, owner__c, area / count(*) OVER (PARTITION BY objekt__c, id, days.day) AS part
          FROM areas CROSS JOIN days LEFT JOIN owned ON unit__c = id AND owned.day = days.day),
totals AS (SELECT objekt__c, sum(area) * 366 AS total FROM areas GROUP BY ALL)
SELECT objekt__c AS objekt_id, owner__c AS owner_id, count(DISTINCT id) AS units, sum(part) / any_value(total) AS share
FROM parts JOIN totals USING (objekt__c) GROUP BY objekt__c, owner__c
"""
