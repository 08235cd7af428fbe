"""Ownership periods: who owns which unit when.

A period is active on a date when ``start_date__c <= date`` and the date is not after
``end_date__c``.  Two readings exist: both bounds required (``open_ended=False``) and a
missing end meaning "still running" (``open_ended=True``).  A missing start is never active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.joins import lookup


def is_active(as_of: Column, open_ended: bool = True) -> Column:
    """Activity of the current row's period on ``as_of``; never NULL."""
    start, end = F.col("start_date__c"), F.col("end_date__c")
    if open_ended:
        cond = start.isNotNull() & (start <= as_of) & (end.isNull() | (as_of <= end))
    else:
        cond = (start <= as_of) & (as_of <= end)
    return F.coalesce(cond, F.lit(False))


def active_ownership(rels: DataFrame, as_of: dt.date, open_ended: bool = False) -> DataFrame:
    """Every stored period with its activity on ``as_of``; the stored ``active__c`` is ignored."""
    return rels.select("id", "start_date__c", "end_date__c",
                       is_active(F.lit(as_of), open_ended).alias("active"))


def month_ends(year: int) -> list[dt.date]:
    out = []
    for m in range(1, 13):
        first_next = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append(first_next - dt.timedelta(days=1))
    return out


def active_by_dates(spark: SparkSession, rels: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Active periods, distinct owners and distinct units on each date.

    Each period is paired only with the dates it covers (at most ``len(dates)`` rows per
    period), then one aggregation counts per date; no join against the date list is needed
    except to keep dates without any active period.
    """
    arr = F.array(*[F.lit(d) for d in dates])
    start, end = F.col("start_date__c"), F.col("end_date__c")
    covered = rels.select(
        "owner__c", "unit__c",
        F.explode(F.filter(arr, lambda d: start.isNotNull() & (start <= d) & (end.isNull() | (d <= end)))).alias("as_of"),
    )
    counts = covered.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("active_periods"),
        F.count_distinct("owner__c").alias("distinct_owners"),
        F.count_distinct("unit__c").alias("distinct_units"),
    )
    all_dates = spark.createDataFrame([(d,) for d in dates], "as_of date")
    return all_dates.join(counts, "as_of", "left").select(
        "as_of",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("active_periods", "distinct_owners", "distinct_units")],
    ).orderBy("as_of")


def distinct_periods(rels: DataFrame) -> DataFrame:
    """One row per period id: its first row by ``last_modified_date`` descending, then name."""
    from .reports import latest_per_id

    return latest_per_id(rels)


def ownership_overlaps(rels: DataFrame) -> DataFrame:
    """Pairs of periods of the same unit whose inclusive date ranges share a day.

    Every overlapping pair has one period that starts first (ties broken by id) and a
    partner that starts on or before the first one's end.  So each period looks up, by
    rank, the start days of its unit that fall inside its own range and joins only the
    periods starting on those days: every joined row is a reported pair, and a unit with
    a long history costs its output, not the square of its periods.

    The ranks are window functions over one row per (unit, start day) and (unit, end
    day), so a unit with very many periods still sorts at most one row per calendar day.
    Open ends run to the end of time.
    """
    far = F.lit(dt.date(9999, 12, 31))
    p = distinct_periods(rels).where(
        F.col("unit__c").isNotNull() & F.col("start_date__c").isNotNull()
        & (F.col("end_date__c").isNull() | (F.col("end_date__c") >= F.col("start_date__c")))
    ).select("id", "unit__c", "owner__c", "start_date__c", "end_date__c",
             F.coalesce(F.col("end_date__c"), far).alias("_until"))

    # rank of each start day within its unit
    by_day = Window.partitionBy("unit__c").orderBy("day")
    days = (p.select("unit__c", F.col("start_date__c").alias("day")).distinct()
            .select("unit__c", "day", F.row_number().over(by_day).alias("rank")))

    # for each end day, the rank of the last start day on or before it (start days sort
    # before end days on the same date, so a partner starting on the end day counts)
    points = days.select("unit__c", "day", "rank", F.lit(0).alias("kind")).unionByName(
        p.select("unit__c", F.col("_until").alias("day")).distinct()
        .select("unit__c", "day", F.lit(None).cast("int").alias("rank"), F.lit(1).alias("kind")))
    upto = Window.partitionBy("unit__c").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (points.select("unit__c", "day", "kind", F.last("rank", ignorenulls=True).over(upto).alias("last_rank"))
             .where(F.col("kind") == 1).select("unit__c", F.col("day").alias("_until"), "last_rank"))

    ranked = p.join(days.withColumnRenamed("day", "start_date__c"), ["unit__c", "start_date__c"])
    first = ranked.join(reach, ["unit__c", "_until"]).select(
        F.col("unit__c"), F.col("id").alias("a_id"), F.col("owner__c").alias("a_owner"),
        F.col("start_date__c").alias("a_start"), F.col("end_date__c").alias("a_end"),
        F.explode(F.sequence(F.col("rank"), F.col("last_rank"))).alias("rank"),
    )
    partner = ranked.select("unit__c", "rank", F.col("id").alias("b_id"), F.col("owner__c").alias("b_owner"),
                            F.col("start_date__c").alias("b_start"), F.col("end_date__c").alias("b_end"))
    pairs = first.join(partner, ["unit__c", "rank"]).where(
        (F.col("b_start") > F.col("a_start")) | (F.col("b_id") > F.col("a_id")))
    a_end, b_end = F.col("a_end"), F.col("b_end")
    return pairs.select(
        F.col("unit__c").alias("unit_id"),
        F.least("a_id", "b_id").alias("id_a"),
        F.greatest("a_id", "b_id").alias("id_b"),
        F.col("b_start").alias("overlap_start"),
        F.when(a_end.isNull(), b_end).when(b_end.isNull(), a_end).otherwise(F.least(a_end, b_end)).alias("overlap_end"),
        F.coalesce(F.col("a_owner") == F.col("b_owner"), F.lit(False)).alias("same_owner"),
    )


def unit_owner_as_of(units: DataFrame, rels: DataFrame, as_of: dt.date) -> DataFrame:
    """Per unit: distinct active owners on ``as_of`` and the owner of the latest-starting period."""
    active = rels.where(is_active(F.lit(as_of), True) & F.col("unit__c").isNotNull())
    per_unit = active.groupBy(F.col("unit__c").alias("unit_id")).agg(
        F.count_distinct("owner__c").cast("int").alias("active_owners"),
        F.max_by("owner__c", F.struct("start_date__c", "id")).alias("owner_id"),
    )
    ids = units.select(F.col("id").alias("unit_id")).where(F.col("unit_id").isNotNull()).distinct()
    return ids.join(per_unit, "unit_id", "left").select(
        "unit_id", F.coalesce(F.col("active_owners"), F.lit(0)).cast("int").alias("active_owners"), "owner_id"
    )


def owner_portfolio(rels: DataFrame, units: DataFrame, as_of: dt.date) -> DataFrame:
    """Per owner with an active period: distinct units and buildings, and their living area.

    The area of a unit is the largest ``wohnflache__c`` among its stored rows, counted once per
    owner however many periods name it.  (owner, unit) pairs are made distinct before the
    join with unit areas, so the join is on unit ids and the owner holding a tenth of all
    periods costs one partial aggregation, not one task.
    """
    active = rels.where(is_active(F.lit(as_of), True) & F.col("owner__c").isNotNull())
    counts = active.groupBy(F.col("owner__c").alias("owner_id")).agg(
        F.count_distinct("unit__c").alias("units"),
        F.count_distinct("parent_objekt__c").alias("buildings"),
    )
    pairs = active.select(F.col("owner__c").alias("owner_id"), F.col("unit__c").alias("unit_id")).where(
        F.col("unit_id").isNotNull()).distinct()
    areas = units.groupBy(F.col("id").alias("unit_id")).agg(F.max("wohnflache__c").alias("area")).where(
        F.col("area").isNotNull())
    area = pairs.join(areas, "unit_id").groupBy("owner_id").agg(F.sum("area").alias("living_area"))
    return counts.join(area, "owner_id", "left").select(
        "owner_id", "units", "buildings",
        F.coalesce(F.col("living_area"), F.lit(0)).cast("decimal(25,2)").alias("living_area"),
    )


def building_owner_emails(rels: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per building: distinct active owners and their distinct normalised email addresses."""
    active = rels.where(is_active(F.lit(as_of), True) & F.col("parent_objekt__c").isNotNull())
    pairs = active.select(F.col("parent_objekt__c").alias("objekt_id"), F.col("owner__c").alias("owner_id")).distinct()
    owners = pairs.groupBy("objekt_id").agg(F.count("owner_id").alias("owners"))
    addr = (
        accounts.select(F.col("id").alias("owner_id"), F.explode(F.array("person_email", "email__c")).alias("e"))
        .select("owner_id", F.lower(F.trim("e")).alias("email"))
        .where(F.col("email").isNotNull())
        .distinct()
    )
    emails = (
        lookup(pairs.where(F.col("owner_id").isNotNull()), addr, "owner_id")
        .select("objekt_id", "email").distinct()
        .groupBy("objekt_id").agg(F.array_sort(F.collect_list("email")).alias("emails"))
    )
    return emails.join(owners, "objekt_id").select("objekt_id", "owners", "emails")


# ---------------------------------------------------------------- SQL statements of the same reports
# The date parameter is written into the SQL as 2024-06-30, the date the jobs default to.

ACTIVE_OWNERSHIP_SQL = """
SELECT id, start_date__c, end_date__c,
       coalesce(start_date__c <= DATE '2024-06-30' AND DATE '2024-06-30' <= end_date__c, false) AS active
FROM owner_relationships
"""

ACTIVE_OWNERSHIP_OPEN_ENDED_SQL = """
SELECT id, start_date__c, end_date__c,
       coalesce(start_date__c <= DATE '2024-06-30'
                AND (end_date__c IS NULL OR DATE '2024-06-30' <= end_date__c), false) AS active
FROM owner_relationships
"""

ACTIVE_OWNERSHIPS_BY_MONTH_SQL = """
WITH d AS (
  SELECT CAST(last_day(make_date(2024, m, 1)) AS DATE) AS as_of FROM range(1, 13) t(m)
)
SELECT d.as_of,
       count(r.one) AS active_periods,
       count(DISTINCT r.owner__c) AS distinct_owners,
       count(DISTINCT r.unit__c) AS distinct_units
FROM d LEFT JOIN (SELECT *, 1 AS one FROM owner_relationships) r
  ON r.start_date__c <= d.as_of AND (r.end_date__c IS NULL OR d.as_of <= r.end_date__c)
GROUP BY d.as_of ORDER BY d.as_of
"""

UNIT_OWNER_AS_OF_SQL = """
WITH act AS (
  SELECT * FROM owner_relationships
  WHERE start_date__c <= DATE '2024-06-30' AND (end_date__c IS NULL OR DATE '2024-06-30' <= end_date__c)
    AND unit__c IS NOT NULL
), per AS (
  SELECT unit__c, count(DISTINCT owner__c) AS n,
         (list(owner__c ORDER BY start_date__c DESC, id DESC))[1] AS owner_id
  FROM act GROUP BY unit__c
)
SELECT u.id AS unit_id, CAST(coalesce(p.n, 0) AS INTEGER) AS active_owners, p.owner_id
FROM (SELECT DISTINCT id FROM units WHERE id IS NOT NULL) u LEFT JOIN per p ON p.unit__c = u.id
"""

OWNER_PORTFOLIO_SQL = """
WITH act AS (
  SELECT * FROM owner_relationships
  WHERE start_date__c <= DATE '2024-06-30' AND (end_date__c IS NULL OR DATE '2024-06-30' <= end_date__c)
    AND owner__c IS NOT NULL
), areas AS (
  SELECT id, max(wohnflache__c) AS area FROM units GROUP BY id
), pairs AS (
  SELECT DISTINCT owner__c, unit__c FROM act WHERE unit__c IS NOT NULL
), area AS (
  SELECT p.owner__c, sum(a.area) AS living_area FROM pairs p JOIN areas a ON a.id = p.unit__c GROUP BY p.owner__c
)
SELECT c.owner__c AS owner_id, c.units, c.buildings,
       CAST(coalesce(area.living_area, 0) AS DECIMAL(25, 2)) AS living_area
FROM (SELECT owner__c, count(DISTINCT unit__c) AS units, count(DISTINCT parent_objekt__c) AS buildings
      FROM act GROUP BY owner__c) c
LEFT JOIN area ON area.owner__c = c.owner__c
"""

BUILDING_OWNER_EMAILS_SQL = """
WITH act AS (
  SELECT DISTINCT parent_objekt__c, owner__c FROM owner_relationships
  WHERE start_date__c <= DATE '2024-06-30' AND (end_date__c IS NULL OR DATE '2024-06-30' <= end_date__c)
    AND parent_objekt__c IS NOT NULL
), addr AS (
  SELECT DISTINCT id, lower(trim(e, ' ')) AS email FROM (
    SELECT id, person_email AS e FROM accounts UNION ALL SELECT id, email__c FROM accounts) WHERE e IS NOT NULL
), em AS (
  SELECT a.parent_objekt__c, list_sort(list(DISTINCT d.email)) AS emails
  FROM act a JOIN addr d ON d.id = a.owner__c GROUP BY a.parent_objekt__c
)
SELECT em.parent_objekt__c AS objekt_id, (SELECT count(DISTINCT owner__c) FROM act x
        WHERE x.parent_objekt__c = em.parent_objekt__c) AS owners, em.emails
FROM em
"""

OWNERSHIP_OVERLAPS_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified_date DESC, name) AS rn
                 FROM owner_relationships WHERE id IS NOT NULL) WHERE rn = 1
    AND unit__c IS NOT NULL AND start_date__c IS NOT NULL AND (end_date__c IS NULL OR end_date__c >= start_date__c)
)
SELECT a.unit__c AS unit_id, a.id AS id_a, b.id AS id_b,
       greatest(a.start_date__c, b.start_date__c) AS overlap_start,
       CASE WHEN a.end_date__c IS NULL THEN b.end_date__c WHEN b.end_date__c IS NULL THEN a.end_date__c
            ELSE least(a.end_date__c, b.end_date__c) END AS overlap_end,
       coalesce(a.owner__c = b.owner__c, false) AS same_owner
FROM p a JOIN p b ON a.unit__c = b.unit__c AND a.id < b.id
WHERE greatest(a.start_date__c, b.start_date__c)
      <= coalesce(least(a.end_date__c, b.end_date__c), a.end_date__c, b.end_date__c, DATE '9999-12-31')
"""
