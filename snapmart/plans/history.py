"""How the register changes from snapshot to snapshot.

Every analysis here first reduces the history to one row per (vehicle,
batch) with whatever that batch says about the vehicle, using partial
aggregation, and then works with windows partitioned by vehicle or with
aggregates per batch. Batch order comes from load times; the list of batches
is tiny (one row per landing), so ordering it needs no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import surrogate_key
from snapmart.operators.extract import Field, extract_typed
from snapmart.operators.snapshots import latest_per_key
from snapmart.plans import registrations as reg

VID = reg.VEHICLE_ID
BID = reg.BATCH_ID
TS = reg.LOADED_AT

# Fields compared between consecutive appearances of a vehicle.
CHANGE_FIELDS = (
    "vin_1_10", "county", "city", "state", "zip_code", "legislative_district", "census_tract_2020",
    "model_year", "make", "model", "ev_type", "cafv_type", "electric_range", "electric_utility",
    "geocoded_column",
)
TYPED_FIELDS = tuple(f.name for f in reg.BRONZE_FIELDS)


def landing_ids(landing: DataFrame) -> DataFrame:
    """Vehicle id and update time of every landing row, parsed as bronze parses them, with lineage."""
    fields = [f for f in reg.BRONZE_FIELDS if f.name in (VID, reg.UPDATED_AT)]
    return extract_typed(landing, "value", fields, keep=(BID, TS, "el_input_filename", "el_loaded_date"))


def batches(landing: DataFrame) -> DataFrame:
    """One row per batch with its load time and its place in load order (1 = oldest)."""
    per = landing.groupBy(BID).agg(F.max(TS).alias(TS))
    w = Window.orderBy(F.col(TS), F.col(BID))
    return per.withColumn("batch_no", F.row_number().over(w))


def presence(rows: DataFrame) -> DataFrame:
    """Distinct (vehicle, batch) pairs with a non-NULL vehicle id."""
    return rows.where(F.col(VID).isNotNull()).select(VID, BID).distinct()


def numbered_presence(rows: DataFrame, batch_list: DataFrame) -> DataFrame:
    """Presence pairs with the batch number and the number of the vehicle's previous appearance."""
    pairs = presence(rows).join(F.broadcast(batch_list.select(BID, TS, "batch_no")), BID)
    w = Window.partitionBy(VID).orderBy("batch_no")
    return pairs.withColumn("prev_no", F.lag("batch_no").over(w))


def vehicle_batch_counts(landing: DataFrame) -> DataFrame:
    """Rows and undated rows per (batch, vehicle), with the batch's lineage.

    Counts of the same pair from different slices of the landing table add up,
    so this is both the first step of ``batch_inventory`` and the state a
    stream keeps between micro-batches.
    """
    return landing_ids(landing).groupBy(BID, VID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(reg.UPDATED_AT).isNull()).alias("_undated"),
        F.first("el_input_filename").alias("el_input_filename"),
        F.max(TS).alias(TS),
        F.max("el_loaded_date").alias("el_loaded_date"),
    )


def merge_vehicle_batch_counts(counts: DataFrame) -> DataFrame:
    """Add up partial ``vehicle_batch_counts`` of the same (batch, vehicle) pair."""
    return counts.groupBy(BID, VID).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_undated").alias("_undated"),
        F.first("el_input_filename").alias("el_input_filename"),
        F.max(TS).alias(TS),
        F.max("el_loaded_date").alias("el_loaded_date"),
    )


def inventory_from_counts(per_vehicle: DataFrame) -> DataFrame:
    """Per batch summary from complete per (batch, vehicle) counts."""
    out = per_vehicle.groupBy(BID).agg(
        F.first("el_input_filename").alias("el_input_filename"),
        F.max(TS).alias(TS),
        F.max("el_loaded_date").alias("el_loaded_date"),
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.count(VID).cast("bigint").alias("vehicle_count"),
        F.coalesce(F.sum(F.when(F.col(VID).isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("_with_id"),
        F.sum("_undated").cast("bigint").alias("null_update_rows"),
    )
    return out.select(
        BID, "el_input_filename", TS, "el_loaded_date", "row_count", "vehicle_count",
        (F.col("_with_id") - F.col("vehicle_count")).alias("repeated_vehicle_rows"), "null_update_rows",
    )


def batch_inventory(landing: DataFrame) -> DataFrame:
    """Per batch: file, load time, rows, distinct vehicles, repeated vehicle rows, undated rows."""
    return inventory_from_counts(vehicle_batch_counts(landing))


def soft_deleted_vehicles(silver_rows: DataFrame) -> DataFrame:
    """Silver rows older than silver's newest load: vanished vehicles and those an older version wins."""
    newest = silver_rows.agg(F.max(TS)).scalar()
    return silver_rows.where(F.col(TS) < newest).select(
        VID, F.col(BID).alias("winning_batch_id"), F.col(TS).alias("winning_loaded_timestamp")
    )


def snapshot_diff(rows: DataFrame, previous: Column, current: Column) -> DataFrame:
    """Vehicles added, removed or retained between two batches (ids as Columns or literals)."""
    pairs = presence(rows)
    flags = pairs.where((F.col(BID) == previous) | (F.col(BID) == current)).groupBy(VID).agg(
        F.max((F.col(BID) == previous).cast("int")).alias("_p"),
        F.max((F.col(BID) == current).cast("int")).alias("_c"),
    )
    status = (
        F.when((F.col("_p") == 1) & (F.col("_c") == 1), F.lit("retained"))
        .when(F.col("_c") == 1, F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return flags.select(VID, status.alias("status"))


def snapshot_churn_by_batch(rows: DataFrame, batch_list: DataFrame) -> DataFrame:
    """Per batch, vehicles added, removed and retained against the batch loaded just before it."""
    numbered = numbered_presence(rows, batch_list)
    per = numbered.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("_present"),
        F.count_if(F.col("prev_no") == F.col("batch_no") - 1).alias("_retained"),
    )
    w = Window.orderBy("batch_no")
    full = batch_list.join(per, "batch_no", "left").select(
        BID, TS, "batch_no",
        F.coalesce("_present", F.lit(0)).alias("_present"),
        F.coalesce("_retained", F.lit(0)).alias("_retained"),
    )
    full = full.withColumn("previous_batch_id", F.lag(BID).over(w)).withColumn(
        "_prev_present", F.coalesce(F.lag("_present").over(w), F.lit(0))
    )
    return full.select(
        BID, TS, "previous_batch_id",
        (F.col("_present") - F.col("_retained")).cast("bigint").alias("added"),
        (F.col("_prev_present") - F.col("_retained")).cast("bigint").alias("removed"),
        F.col("_retained").cast("bigint").alias("retained"),
    )


def first_seen_by_batch(rows: DataFrame, batch_list: DataFrame) -> DataFrame:
    """Per batch: vehicles seen for the first time, returning after an absence, and present."""
    numbered = numbered_presence(rows, batch_list)
    per = numbered.groupBy("batch_no").agg(
        F.count_if(F.col("prev_no").isNull()).alias("_new"),
        F.count_if(F.col("prev_no") < F.col("batch_no") - 1).alias("_returning"),
        F.count(F.lit(1)).alias("_present"),
    )
    out = batch_list.join(per, "batch_no", "left")
    return out.select(
        BID, TS,
        F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_vehicles"),
        F.coalesce("_returning", F.lit(0)).cast("bigint").alias("returning_vehicles"),
        F.coalesce("_present", F.lit(0)).cast("bigint").alias("present_vehicles"),
    )


def live_registrations_by_batch(rows: DataFrame, batch_list: DataFrame) -> DataFrame:
    """Per batch, vehicles present and vehicles live in the current snapshot as of that batch.

    As of batch b, a vehicle is live when its winning version among versions
    loaded up to b was loaded in b. Versions rank by update time (NULL first),
    then load time, so the vehicle is live exactly when it appears in b and
    b's best update time is at least the best of all its earlier batches, an
    undated version beating every dated one. A running maximum over the
    vehicle's batches answers this for every batch in one pass, without
    rebuilding the snapshot per batch. NULL ids count as one vehicle, as they
    form one group in silver.
    """
    per = rows.groupBy(VID, BID).agg(
        F.max(F.col(reg.UPDATED_AT).isNull().cast("int")).alias("_undated"),
        F.max(reg.UPDATED_AT).alias("_best"),
    ).join(F.broadcast(batch_list.select(BID, "batch_no")), BID)
    w = Window.partitionBy(VID).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_prev_undated", F.max("_undated").over(w)).withColumn(
        "_prev_best", F.max("_best").over(w)
    )
    live = (
        F.col("_prev_undated").isNull()
        | (F.col("_undated") == 1)
        | ((F.col("_prev_undated") == 0) & ((F.col("_prev_best").isNull()) | (F.col("_best") >= F.col("_prev_best"))))
    )
    counts = per.groupBy("batch_no").agg(
        F.count(VID).cast("bigint").alias("present_vehicles"),
        F.count_if(live).cast("bigint").alias("live_vehicles"),
    )
    out = batch_list.join(counts, "batch_no", "left")
    return out.select(
        BID, TS,
        F.coalesce("present_vehicles", F.lit(0)).cast("bigint").alias("present_vehicles"),
        F.coalesce("live_vehicles", F.lit(0)).cast("bigint").alias("live_vehicles"),
    )


def vehicles_lost_from_current(bronze_rows: DataFrame, silver_rows: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Vehicles in silver's newest batch that the current snapshot drops, with the winning version."""
    newest = silver_rows.agg(F.max(TS)).scalar()
    in_newest = bronze_rows.where((F.col(TS) == newest) & F.col(VID).isNotNull()).select(VID).distinct()
    lost = in_newest.join(current_rows.select(VID), VID, "left_anti")
    winners = silver_rows.select(
        VID, F.col(BID).alias("winning_batch_id"), F.col(reg.UPDATED_AT).alias("winning_updated_at")
    )
    out = lost.join(winners, VID, "inner")
    reason = F.when(F.col("winning_updated_at").isNull(), F.lit("undated_version")).otherwise(F.lit("older_version"))
    return out.select(VID, "winning_batch_id", "winning_updated_at", reason.alias("reason"))


def update_time_regressions(bronze_rows: DataFrame) -> DataFrame:
    """Vehicle appearances whose best update time is lower than at the previous appearance."""
    per = bronze_rows.where(F.col(VID).isNotNull()).groupBy(VID, BID).agg(
        F.max(TS).alias(TS), F.max(reg.UPDATED_AT).alias("socrata_updated_at")
    )
    w = Window.partitionBy(VID).orderBy(TS, BID)
    per = per.withColumn("previous_batch_id", F.lag(BID).over(w)).withColumn(
        "previous_updated_at", F.lag("socrata_updated_at").over(w)
    )
    return per.where(
        F.col("previous_updated_at").isNotNull()
        & F.col("socrata_updated_at").isNotNull()
        & (F.col("socrata_updated_at") < F.col("previous_updated_at"))
    ).select(VID, BID, "previous_batch_id", "previous_updated_at", "socrata_updated_at")


def conflicting_vehicle_versions(bronze_rows: DataFrame) -> DataFrame:
    """(vehicle, batch) pairs with two or more distinct typed contents."""
    per_version = bronze_rows.where(F.col(VID).isNotNull()).groupBy(VID, BID, *TYPED_FIELDS).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    out = per_version.groupBy(VID, BID).agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return out.where(F.col("versions") >= 2)


def vehicle_attribute_changes(bronze_rows: DataFrame) -> DataFrame:
    """Field-level changes between consecutive unambiguous appearances of each vehicle.

    Appearances with conflicting contents in one batch are left out. Each
    field that differs (NULL equal to NULL) gives one row with old and new
    values as text.
    """
    versions = bronze_rows.where(F.col(VID).isNotNull()).groupBy(VID, BID, *CHANGE_FIELDS).agg(F.max(TS).alias(TS))
    w_count = Window.partitionBy(VID, BID)
    single = versions.withColumn("_versions", F.count(F.lit(1)).over(w_count)).where(F.col("_versions") == 1)
    w = Window.partitionBy(VID).orderBy(TS, BID)
    prev = single.select(
        VID, BID, TS, *CHANGE_FIELDS,
        F.lag(BID).over(w).alias("previous_batch_id"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CHANGE_FIELDS],
    ).where(F.col("previous_batch_id").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
                F.struct(
                    F.lit(c).alias("field_name"),
                    F.col(f"_prev_{c}").cast("string").alias("old_value"),
                    F.col(c).cast("string").alias("new_value"),
                ),
            )
            for c in CHANGE_FIELDS
        ]
    )
    exploded = prev.select(VID, BID, "previous_batch_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c"))
    return exploded.select(VID, BID, "previous_batch_id", "_c.field_name", "_c.old_value", "_c.new_value")


def reloaded_files(landing: DataFrame) -> DataFrame:
    """Files landed under two or more batch ids, and whether every landing held the same rows.

    Only rows of reloaded files are compared. Two landings hold the same
    multiset of texts exactly when every text occurs in every landing of the
    file, the same number of times.
    """
    per_file = landing.groupBy("el_input_filename").agg(
        F.count_distinct(BID).cast("bigint").alias("batches"),
        F.min(TS).alias("first_loaded"),
        F.max(TS).alias("last_loaded"),
    ).where(F.col("batches") >= 2)
    # One row per export file: small by construction, so it is broadcast and a
    # file holding a large share of the rows never lands in one join task.
    files = F.broadcast(per_file.select("el_input_filename", "batches"))
    rows = landing.join(files.select("el_input_filename"), "el_input_filename", "left_semi")
    per_text = rows.groupBy("el_input_filename", BID, "value").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_text.groupBy("el_input_filename", "value").agg(
        F.count(F.lit(1)).alias("_batches"), F.min("_n").alias("_lo"), F.max("_n").alias("_hi")
    )
    checked = per_value.join(files, "el_input_filename").groupBy(
        "el_input_filename"
    ).agg(F.bool_and((F.col("_batches") == F.col("batches")) & (F.col("_lo") == F.col("_hi"))).alias("same_rows"))
    out = per_file.join(checked, "el_input_filename", "left")
    return out.select(
        "el_input_filename", "batches", "first_loaded", "last_loaded",
        F.coalesce("same_rows", F.lit(True)).alias("same_rows"),
    )


def location_coordinate_conflicts(current_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Locations whose vehicles carry two or more distinct points, and whether the stored point is one of them."""
    keyed = current_rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        surrogate_key(*reg.LOCATION_ATTRS).alias("location_key"), "latitude", "longitude"
    ).distinct()
    dims = locations.select("location_key", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    joined = keyed.join(dims, "location_key")
    per = joined.groupBy("location_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.max((F.col("latitude") == F.col("_lat")) & (F.col("longitude") == F.col("_lon"))).alias("real_point"),
        F.first("_lat").alias("latitude"),
        F.first("_lon").alias("longitude"),
    )
    return per.where(F.col("points") >= 2).select(
        "location_key", "points", "latitude", "longitude", F.coalesce("real_point", F.lit(False)).alias("real_point")
    )


def registrations_between(before: DataFrame, after: DataFrame, by: str = "make") -> DataFrame:
    """Live vehicles per ``by`` in two current snapshots, with the change."""
    b = before.groupBy(by).agg(F.count(F.lit(1)).alias("before"))
    a = after.groupBy(by).agg(F.count(F.lit(1)).alias("after"))
    out = b.join(a, b[by].eqNullSafe(a[by]), "full_outer").select(
        F.coalesce(b[by], a[by]).alias(by),
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )
    return out.withColumn("change", F.col("after") - F.col("before"))


def batch_survival(rows: DataFrame, batch_list: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Per landed batch: its distinct vehicles and how many of them the current snapshot holds.

    Presence pairs are flagged by a join with the live vehicle ids on the
    vehicle id, then counted per batch; no batch's vehicles are gathered in
    one place.
    """
    live = current_rows.select(VID).where(F.col(VID).isNotNull()).distinct().withColumn("_live", F.lit(1))
    flagged = presence(rows).join(live, VID, "left")
    per = flagged.groupBy(BID).agg(
        F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        F.count("_live").cast("bigint").alias("still_live"),
    )
    out = per.join(F.broadcast(batch_list.select(BID, TS, "batch_no")), BID)
    return out.select(
        BID,
        TS,
        F.col("batch_no").cast("int").alias("batch_no"),
        "vehicles",
        "still_live",
        (F.col("still_live").cast("double") / F.col("vehicles").cast("double")).alias("survival_share"),
    )


def _snapshot_versions(bronze_rows: DataFrame) -> DataFrame:
    """Each vehicle's best version in every snapshot that holds it."""
    return latest_per_key(bronze_rows, [VID, TS], [reg.UPDATED_AT])


def current_by_batch(bronze_rows: DataFrame, batch_list: DataFrame) -> DataFrame:
    """The current snapshot as it stood after every batch, in one pass over the history.

    A version wins when no earlier snapshot held a better one of its vehicle. After
    a batch, the live vehicles are the winners of the newest snapshot that has any.
    """
    earlier = Window.partitionBy(VID).orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    undated = F.col(reg.UPDATED_AT).isNull()
    beaten = ~undated & (
        F.coalesce(F.max(undated).over(earlier), F.lit(False))
        | F.coalesce(F.max(reg.UPDATED_AT).over(earlier) > F.col(reg.UPDATED_AT), F.lit(False))
    )
    winners = _snapshot_versions(bronze_rows).withColumn("_beaten", beaten).where(~F.col("_beaten"))
    with_winners = winners.select(F.col(TS).alias("_live")).distinct()
    so_far = Window.orderBy("as_of_loaded_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = (
        batch_list.select(F.col(BID).alias("as_of_batch"), F.col(TS).alias("as_of_loaded_timestamp"))
        .join(with_winners, F.col("as_of_loaded_timestamp") == F.col("_live"), "left")
        .withColumn("_live", F.max("_live").over(so_far))
    )
    live = winners.join(as_of, F.col(TS) == F.col("_live"))
    return reg.clean_current(live, ("as_of_batch", "as_of_loaded_timestamp"))


def vehicle_history(bronze_rows: DataFrame) -> DataFrame:
    """Per vehicle, the periods of successive snapshots during which its record stayed the same.

    ``valid_to`` is the first snapshot after the period, NULL while it lasts.
    """
    times = bronze_rows.select(TS).distinct()
    in_order = Window.orderBy(TS)
    snapshots = times.select(TS, F.row_number().over(in_order).alias("_no"), F.lead(TS).over(in_order).alias("_next"))
    versions = _snapshot_versions(bronze_rows.where(F.col(VID).isNotNull())).join(snapshots, TS)
    versions = versions.select(VID, TS, "_no", "_next", F.struct(*CHANGE_FIELDS).alias("_record"))
    w = Window.partitionBy(VID).orderBy("_no")
    goes_on = (F.lag("_no").over(w) == F.col("_no") - 1) & F.lag("_record").over(w).eqNullSafe(F.col("_record"))
    starts = versions.withColumn("_start", F.when(goes_on, 0).otherwise(1))
    periods = starts.withColumn("_period", F.sum("_start").over(w)).groupBy(VID, "_period").agg(
        F.min(TS).alias("valid_from"),
        F.max_by("_next", "_no").alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots"),
        F.first("_record").alias("_record"),
    )
    return periods.select(VID, "valid_from", "valid_to", "snapshots", "_record.*")
