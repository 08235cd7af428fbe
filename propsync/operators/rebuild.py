"""Rebuild the tables from the landed source history alone.

Merges keep first-loaded values and never delete, so stored tables drift away from the source.  A
rebuild starts over: every id takes all values of its newest usable record, deletions are carried
out with their dependants, and what can't be stored is set aside with the rules it breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import SPECS
from ..functions.joins import unresolved_by_parent
from ..session import materialize
from ..spec import TableSpec
from . import checks
from .conform import apply_defaults, source_struct, typed_columns
from .history import newest_order, versions

PLACE = ["extract_id", "page_no", "pos"]


def judged_records(records: DataFrame) -> DataFrame:
    """Records with a usable id and date, with the ``rules`` that they break (null: none)."""
    dated = versions(records).where(F.col("lmd").isNotNull())
    dated = materialize(dated.select(*PLACE, "object_type", "table", "rid", "lmd", "deleted", "record"), "history")
    rules = (checks.incoming_violations(dated.where("not deleted"), ("missing_field", "not_null", "domain"))
             .groupBy(*PLACE).agg(F.array_sort(F.collect_set("rule")).alias("rules")))
    return dated.join(rules, PLACE, "left")


def _newest_rows(judged: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per ``id``: its outcome by its own records, and the columns and place of the record to store."""
    own = judged.where(F.col("object_type") == spec.object_type).withColumn("_src", source_struct(F.col("record"), spec))
    usable = ~F.col("deleted") & F.col("rules").isNull()
    row = F.struct(*(c for c in typed_columns(F.col("_src"), spec)), *PLACE)
    newest = own.groupBy("rid").agg(F.max_by("deleted", newest_order()).alias("gone"),
                                    F.max_by(F.when(usable, row), F.when(usable, newest_order())).alias("row"))
    outcome = F.when(F.col("gone"), "deleted").when(F.col("row").isNull(), "refused").otherwise("kept")
    return newest.select(F.col("rid"), outcome.alias("outcome"), "row.*").drop("id").withColumnRenamed("rid", "id")


def _settled(rows: DataFrame, spec: TableSpec, parents: DataFrame) -> DataFrame:
    """Outcomes after a look at the parents, and ``emptied``: the references of a kept row that lead nowhere.

    ``parents`` has ``parent`` (a table), ``id`` and ``outcome``.
    """
    refs = checks.references(rows.where("outcome = 'kept'"), spec)
    lost = materialize(unresolved_by_parent(refs, "value", parents.where("outcome = 'kept'").select("parent", "id")), "lost_references")
    stray = unresolved_by_parent(lost, "value", parents.where("outcome = 'deleted'").select("parent", "id"))
    columns = lambda refs, name: refs.groupBy("id").agg(F.array_sort(F.collect_set("column")).alias(name))
    found = rows.join(columns(lost, "lost"), "id", "left").join(columns(stray, "stray"), "id", "left")
    names = lambda keys: F.array(*map(F.lit, keys)).cast("array<string>")
    none = F.array().cast("array<string>")
    deleted = F.array_except(F.coalesce("lost", none), F.coalesce("stray", none))
    required = {c.name for c in spec.required_columns}
    outcome = (F.when(F.col("outcome") != "kept", F.col("outcome"))
               .when(F.arrays_overlap(deleted, names(k.column for k in spec.foreign_keys if k.cascade)), "deleted")
               .when(F.arrays_overlap(F.coalesce("lost", none), names(k.column for k in spec.foreign_keys if k.column in required)), "refused")
               .otherwise("kept"))
    return found.withColumn("outcome", outcome).withColumn("emptied", F.when(outcome == "kept", F.coalesce("lost", none)).otherwise(none)).drop("lost", "stray")


def rebuild(records: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Outcomes, the four rebuilt tables, and the records of refused ids with the rules that they break.

    ``records`` are all landed records, deletions included; those without an id or a readable
    modification date say nothing.  The newest record of an id decides: it is ``deleted`` if that
    record says so; else its newest record that breaks no rule is stored (``kept``); an id without
    one is ``refused``.  Units and ownerships go with a deleted building or unit, and a unit whose
    building isn't kept is refused, since it can't do without.  Any other reference to a row that
    isn't kept becomes NULL and is listed in ``emptied``.

    Parents are settled before their children.  Each id is one small partial row per task, however
    often it changed, and references are judged by their distinct values.
    """
    judged = materialize(judged_records(records), "judged_records")
    outcomes, tables, refused, parents = [], {}, [], None
    for spec in SPECS:
        rows = materialize(_newest_rows(judged, spec), "newest_rows")
        own = rows.select(F.lit(spec.name).alias("parent"), "id", "outcome")
        # a table may refer to itself: what its own records say of an account is final
        rows = materialize(_settled(rows, spec, own if parents is None else parents.unionByName(own)), "settled_rows")
        own = rows.select(F.lit(spec.name).alias("parent"), "id", "outcome")
        parents = own if parents is None else parents.unionByName(own)
        kept = F.col("outcome") == "kept"
        outcomes.append(rows.select(F.lit(spec.name).alias("table"), "id", "outcome", "emptied",
                                    *(F.when(kept, F.col(c)).alias(c) for c in ("name", "last_modified_date"))))
        keys = {k.column for k in spec.foreign_keys}
        stored = rows.where(kept).select(*(F.when(~F.array_contains("emptied", c.name), F.col(c.name)).alias(c.name) if c.name in keys else c.name
                                           for c in spec.mapped_columns))
        tables[spec.name] = apply_defaults(stored, spec, keep=[])
        # the record that would have been stored breaks the reference; the others have rules of their own
        ids = rows.where("outcome = 'refused'").select(F.col("id").alias("rid"), F.struct(*PLACE).alias("chosen"))
        aside = judged.where((F.col("object_type") == spec.object_type) & ~F.col("deleted")).join(ids, "rid")
        rules = F.when(F.struct(*PLACE) == F.col("chosen"), F.array(F.lit("foreign_key"))).otherwise(F.col("rules"))
        refused.append(aside.select("table", F.col("rid").alias("id"), *PLACE, "record", rules.alias("rules")).where("rules is not null"))
    return reduce(DataFrame.unionByName, outcomes), tables, reduce(DataFrame.unionByName, refused)
