"""Applying connection-registry patches, in submission order, as one set-based job.

A patch is a JSON object naming a ``conn_id`` and the fields to set; an explicit
null clears a field and an omitted field is left alone.  Applying patches one
after another leaves, for every (connection, field), the value of the last
patch that supplied it, so the final registry is an aggregation per
(conn_id, field) joined to the current registry: no patch-by-patch loop and no
hot connection gathered in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.json import json_type, object_map
from barflow.operators.parse import with_computed
from barflow.schemas import REGISTRY_FIELDS

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def reject_reason(top: Column, typed: Column) -> Column:
    """Why a patch cannot be applied (malformed, no_conn_id, bad_port), or null.

    ``top`` is its body as a string map, ``typed`` holds ``conn_id`` and ``port`` with their JSON types.
    """
    conn_type = json_type(typed["conn_id"], "$")
    port_type = json_type(typed["port"], "$")
    has_port = F.coalesce(F.map_contains_key(top, "port"), F.lit(False))
    port_ok = (port_type == "VOID") | (
        port_type.isin(_INTEGER_TYPES) & F.try_variant_get(typed["port"], "$", "int").isNotNull()
    )
    return (
        F.when(top.isNull(), F.lit("malformed"))
        .when(~F.coalesce(conn_type == "STRING", F.lit(False)), F.lit("no_conn_id"))
        .when(has_port & ~F.coalesce(port_ok, F.lit(False)), F.lit("bad_port"))
    )


def classify(patches: DataFrame) -> DataFrame:
    """Patches with their ``reason`` (null when applicable), ``conn_id`` and supplied fields."""
    parsed = with_computed(
        patches, {"_top": object_map(F.col("body")), "_typed": F.from_json("body", "conn_id variant, port variant")}
    )
    top = F.col("_top")
    fields = F.array(*[F.lit(f) for f in REGISTRY_FIELDS])
    return parsed.select(
        "patch_id",
        reject_reason(top, F.col("_typed")).alias("reason"),
        top.getItem("conn_id").alias("conn_id"),
        F.map_filter(top, lambda k, v: F.array_contains(fields, k)).alias("supplied"),
    )


def supplied_values(applied: DataFrame) -> DataFrame:
    """One row per (patch, field) a patch supplies: ``patch_id, conn_id, field, value``."""
    return applied.select("patch_id", "conn_id", F.explode("supplied").alias("field", "value"))


def _typed(field: str, value: Column) -> Column:
    return value.cast("int") if field == "port" else value


def upsert(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """The registry after applying every applicable patch in ascending ``patch_id``."""
    applied = classify(patches).where(F.col("reason").isNull())
    last = (
        supplied_values(applied)
        .groupBy("conn_id", "field")
        .agg(F.max(F.struct("patch_id", "value")).alias("_last"))
        .groupBy("conn_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "_last.value"))).alias("updates"))
    )
    touched = applied.select("conn_id").distinct().join(last, "conn_id", "left")
    joined = registry.join(touched.withColumn("_patched", F.lit(True)), "conn_id", "full_outer")
    cols = [F.col("conn_id")]
    for f in REGISTRY_FIELDS:
        has = F.coalesce(F.map_contains_key("updates", f), F.lit(False))
        cols.append(F.when(has, _typed(f, F.col("updates").getItem(f))).otherwise(F.col(f)).alias(f))
    return joined.select(*cols)


def previous_values(values: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Add each supplied value's predecessor: the value of the same (conn_id, field)
    from the latest earlier patch, with ``_prev_patch`` null when there is none.

    Rows are ordered within buckets of ``bucket_size`` consecutive patch ids, so
    no window holds more than a bucket's worth of one connection's edits; the
    first row of a bucket takes its predecessor from the last row of the
    nearest earlier bucket, found on the one-row-per-bucket summary.
    """
    keys = ["conn_id", "field"]
    b = values.withColumn("_bucket", F.floor(F.col("patch_id") / F.lit(bucket_size)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("patch_id")
    b = b.withColumns({"_lag_patch": F.lag("patch_id").over(inside), "_lag_value": F.lag("value").over(inside)})
    last = b.groupBy(*keys, "_bucket").agg(F.max(F.struct("patch_id", "value")).alias("_last"))
    carry = last.select(*keys, "_bucket", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"))
    joined = b.join(carry, [*keys, "_bucket"])
    in_bucket = F.col("_lag_patch").isNotNull()
    return joined.select(
        *[c for c in values.columns],
        F.when(in_bucket, F.col("_lag_patch")).otherwise(F.col("_carry.patch_id")).alias("_prev_patch"),
        F.when(in_bucket, F.col("_lag_value")).otherwise(F.col("_carry.value")).alias("_prev_value"),
    )


def change_log(registry: DataFrame, patches: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Every field value an applied patch actually changed, with old and new value."""
    applied = classify(patches).where(F.col("reason").isNull())
    values = supplied_values(applied).withColumn(
        "value", F.when(F.col("field") == "port", F.col("value").cast("int").cast("string")).otherwise(F.col("value"))
    )
    current = registry.select(
        "conn_id",
        F.create_map(*[x for f in REGISTRY_FIELDS for x in (F.lit(f), F.col(f).cast("string"))]).alias("_current"),
    )
    first_patch = applied.groupBy("conn_id").agg(F.min("patch_id").alias("_first"))
    seq = previous_values(values, bucket_size)
    joined = seq.join(current, "conn_id", "left").join(first_patch, "conn_id")
    old = F.when(F.col("_prev_patch").isNotNull(), F.col("_prev_value")).otherwise(
        F.element_at(F.col("_current"), F.col("field"))
    )
    inserted = F.col("_current").isNull() & (F.col("patch_id") == F.col("_first"))
    return (
        joined.select("patch_id", "field", "conn_id", old.alias("old_value"), F.col("value").alias("new_value"),
                      inserted.alias("inserted"))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def snapshot_diff(snapshots: DataFrame, start: date, end: date) -> DataFrame:
    """One row per connection and field whose value differs between two days' snapshots.

    A connection absent from a snapshot has null in every field there.  Text compares exactly.
    """
    def on(day: date) -> Column:
        values = F.struct(*[F.col(f).cast("string").alias(f) for f in REGISTRY_FIELDS])
        return F.max(F.when(F.col("taken_on") == F.lit(day), values))

    both = snapshots.where(F.col("taken_on").isin(start, end)).groupBy("conn_id").agg(on(start).alias("old"), on(end).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    fields = [
        F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value"))
        for f in REGISTRY_FIELDS
    ]
    return (
        both.select("conn_id", change.alias("change"), F.inline(F.array(*fields)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("conn_id", "field", "change", "old_value", "new_value")
    )
