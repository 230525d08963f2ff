"""The vehicle-register warehouse: landing -> bronze -> silver -> current -> gold.

Each layer is a function from DataFrame to DataFrame built from the generic
operators, so a caller can write it, test it or keep composing it:

* ``bronze``: every landing row typed into eighteen fields plus lineage and a
  hashed (vehicle, batch) key;
* ``silver``: the latest version of every vehicle ever landed;
* ``current``: vehicles whose winning version is in the newest batch, with
  cleaned names, recoded eligibility and parsed coordinates;
* ``dim_location``, ``dim_vehicle``, ``dim_utility`` and ``fact_registrations``:
  the star schema, keyed by hashes of the attributes so the fact needs no
  lookup join;
* ``star``: the fact joined back to its dimensions for reporting.

Vehicle column names live here and nowhere else in the library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.columns import (
    bounded_text,
    default_if_empty,
    parse_point,
    recode,
    surrogate_key,
)
from snapmart.operators.extract import Field, extract_typed
from snapmart.operators.quality import Rule
from snapmart.operators.snapshots import current_snapshot, latest_per_key
from snapmart.operators.star import build_dimension, build_fact, join_star

# Schema of the landing table: one raw JSON record per row plus batch lineage.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("el_loaded_timestamp", T.TimestampNTZType()),
        T.StructField("el_loaded_date", T.DateType()),
        T.StructField("el_input_filename", T.StringType()),
        T.StructField("el_batch_id", T.StringType()),
    ]
)

# The eighteen bronze fields in column order, with their text limits
# (varchar lengths) or integer kinds; census tract is read from key _2020_census_tract.
BRONZE_FIELDS: tuple[Field, ...] = (
    Field("vin_1_10", limit=10),
    Field("county", limit=100),
    Field("city", limit=100),
    Field("state", limit=2),
    Field("model_year", "int"),
    Field("make", limit=100),
    Field("model", limit=100),
    Field("ev_type", limit=50),
    Field("cafv_type", limit=100),
    Field("electric_range", "int"),
    Field("dol_vehicle_id", "bigint"),
    Field("electric_utility", limit=200),
    Field("legislative_district", "int"),
    Field("zip_code", limit=10),
    Field("census_tract_2020", limit=20, key="_2020_census_tract"),
    Field("geocoded_column"),
    Field("socrata_id", limit=50),
    Field("socrata_updated_at", "bigint"),
)

FILENAME_LIMIT = 255
LINEAGE = ("el_batch_id", "el_loaded_timestamp", "el_loaded_date", "el_input_filename")
VEHICLE_ID = "dol_vehicle_id"
BATCH_ID = "el_batch_id"
LOADED_AT = "el_loaded_timestamp"
UPDATED_AT = "socrata_updated_at"
# Version order of silver: publisher update time, then load time, newest first, NULL first.
VERSION_ORDER = (UPDATED_AT, LOADED_AT)

BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
EV_TYPES = (BEV, PHEV)
# Eligibility phrases of the register and their recoded labels.
ELIGIBILITY = {
    "Clean Alternative Fuel Vehicle Eligible": "Eligible",
    "Not eligible due to low battery range": "Not Eligible",
}
ELIGIBILITY_LABELS = ("Eligible", "Not Eligible", "Unknown")
HOME_STATE = "WA"

LOCATION_ATTRS = ("county", "city", "state", "zip_code", "legislative_district", "census_tract_2020")
VEHICLE_ATTRS = ("make", "model", "model_year", "ev_type", "cafv_type", "electric_range")
UTILITY_ATTRS = ("electric_utility",)
DIMENSIONS = {
    "location_key": LOCATION_ATTRS,
    "vehicle_key": VEHICLE_ATTRS,
    "utility_key": UTILITY_ATTRS,
}
CURRENT_COLUMNS = (
    "dol_vehicle_id", "vin_1_10", "county", "city", "state", "zip_code", "legislative_district",
    "census_tract_2020", "model_year", "make", "model", "ev_type", "cafv_type", "electric_range",
    "electric_utility", "latitude", "longitude",
)
BRONZE_COLUMNS = ("surrogate_key", *(f.name for f in BRONZE_FIELDS), *LINEAGE)
SILVER_COLUMNS = BRONZE_COLUMNS[1:]


def read_landing(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan one or more landing folders or files with the declared landing schema.

    Each path is scanned on its own and the scans are unioned, so a single
    file and a date-partitioned folder can be read together.
    """
    scans = [spark.read.schema(LANDING_SCHEMA).parquet(p).select(*LANDING_SCHEMA.fieldNames()) for p in paths]
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out


def bronze(landing: DataFrame) -> DataFrame:
    """One typed row per landing row; repeated rows stay.

    The JSON is parsed once; a field that is not integer text where one is
    required fails the job rather than becoming NULL.
    """
    typed = extract_typed(
        landing,
        "value",
        BRONZE_FIELDS,
        keep=(
            F.col("el_batch_id"),
            F.col("el_loaded_timestamp"),
            F.col("el_loaded_date"),
            bounded_text("el_input_filename", FILENAME_LIMIT).alias("el_input_filename"),
        ),
    )
    return typed.select(surrogate_key(VEHICLE_ID, BATCH_ID).alias("surrogate_key"), *BRONZE_COLUMNS[1:])


def silver(bronze_rows: DataFrame) -> DataFrame:
    """The winning version of every vehicle ever landed (vanished ones included).

    Highest update time wins, NULL above every number; ties go to the latest
    load. NULL ids form one group.
    """
    return latest_per_key(bronze_rows, [VEHICLE_ID], VERSION_ORDER).select(*SILVER_COLUMNS)


def silver_columns(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows in silver's column order (without the surrogate key)."""
    return bronze_rows.select(*SILVER_COLUMNS)


def clean_current(live: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and the cleaned columns of live silver rows: default names, recoded eligibility, coordinates."""
    point = parse_point("geocoded_column")
    return live.select(
        *keep,
        VEHICLE_ID,
        "vin_1_10",
        default_if_empty("county", "Unknown").alias("county"),
        default_if_empty("city", "Unknown").alias("city"),
        "state",
        "zip_code",
        "legislative_district",
        "census_tract_2020",
        "model_year",
        "make",
        "model",
        "ev_type",
        recode("cafv_type", ELIGIBILITY, "Unknown").alias("cafv_type"),
        "electric_range",
        "electric_utility",
        point.getField("latitude").alias("latitude"),
        point.getField("longitude").alias("longitude"),
    )


def current(silver_rows: DataFrame) -> DataFrame:
    """Vehicles whose winning version carries silver's newest load time, cleaned.

    A vehicle whose winning version is older is not live even if it appears in
    the newest batch.
    """
    return clean_current(current_snapshot(silver_rows, LOADED_AT))


def dim_location(current_rows: DataFrame) -> DataFrame:
    """One row per six-attribute location, with the greatest latitude and longitude taken separately."""
    return build_dimension(
        current_rows,
        LOCATION_ATTRS,
        "location_key",
        {"latitude": F.max("latitude"), "longitude": F.max("longitude")},
    )


def dim_vehicle(current_rows: DataFrame) -> DataFrame:
    """One row per vehicle specification."""
    return build_dimension(current_rows, VEHICLE_ATTRS, "vehicle_key")


def dim_utility(current_rows: DataFrame) -> DataFrame:
    """One row per utility text, NULL and empty included, kept whole."""
    return build_dimension(current_rows, UTILITY_ATTRS, "utility_key")


def fact_registrations(current_rows: DataFrame) -> DataFrame:
    """One row per live vehicle with its three hashed dimension keys and a count of 1."""
    return build_fact(current_rows, [VEHICLE_ID, "vin_1_10"], DIMENSIONS, "registration_count")


STAR_COLUMNS = (
    "dol_vehicle_id", "vin_1_10", "county", "city", "state", "zip_code", "legislative_district",
    "census_tract_2020", "latitude", "longitude", "make", "model", "model_year", "ev_type", "cafv_type",
    "electric_range", "electric_utility", "registration_count",
)


def gold(current_rows: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables built from one current snapshot."""
    return {
        "dim_location": dim_location(current_rows),
        "dim_vehicle": dim_vehicle(current_rows),
        "dim_utility": dim_utility(current_rows),
        "fact_ev_registrations": fact_registrations(current_rows),
    }


def star(fact: DataFrame, locations: DataFrame, vehicles: DataFrame, utilities: DataFrame) -> DataFrame:
    """The fact joined to its three dimensions: one wide row per live vehicle."""
    joined = join_star(
        fact, {"location_key": locations, "vehicle_key": vehicles, "utility_key": utilities}
    )
    return joined.select(*STAR_COLUMNS)


def current_from_landing(landing: DataFrame) -> DataFrame:
    """Landing -> bronze -> silver -> current in one plan."""
    return current(silver(bronze(landing)))


def landing_as_of(landing: DataFrame, batch_id: str) -> DataFrame:
    """Landing rows loaded at or before the load time of ``batch_id``.

    The load time is a scalar subquery, so the cut happens on the executors and
    the filter reaches the Parquet scan.
    """
    cut = landing.where(F.col(BATCH_ID) == F.lit(batch_id)).agg(F.max(LOADED_AT)).scalar()
    return landing.where(F.col(LOADED_AT) <= cut)


# The declared checks of every layer, in layer order.
QUALITY_RULES: tuple[Rule, ...] = (
    *(Rule("bronze_ev_data", "not_null", (c,)) for c in
      ("dol_vehicle_id", "el_batch_id", "vin_1_10", "model_year", "make", "ev_type", "state")),
    Rule("bronze_ev_data", "unique_combination", ("dol_vehicle_id", "el_batch_id")),
    Rule("bronze_ev_data", "accepted_values", ("ev_type",), values=EV_TYPES),
    Rule("silver_ev_data", "not_null", ("dol_vehicle_id",)),
    Rule("silver_ev_data", "unique", ("dol_vehicle_id",)),
    *(Rule("dim_location", "not_null", (c,)) for c in ("location_key", "county", "city")),
    Rule("dim_location", "unique", ("location_key",)),
    *(Rule("dim_vehicle", "not_null", (c,)) for c in ("vehicle_key", "make", "model_year", "ev_type", "cafv_type")),
    Rule("dim_vehicle", "unique", ("vehicle_key",)),
    Rule("dim_vehicle", "accepted_values", ("ev_type",), values=EV_TYPES),
    Rule("dim_vehicle", "accepted_values", ("cafv_type",), values=ELIGIBILITY_LABELS),
    Rule("dim_utility", "not_null", ("utility_key",)),
    Rule("dim_utility", "unique", ("utility_key",)),
    *(Rule("fact_ev_registrations", "not_null", (c,)) for c in
      ("dol_vehicle_id", "vin_1_10", "location_key", "vehicle_key", "utility_key", "registration_count")),
    Rule("fact_ev_registrations", "unique", ("dol_vehicle_id",)),
    Rule("fact_ev_registrations", "relationships", ("location_key",), parent="dim_location", parent_key="location_key"),
    Rule("fact_ev_registrations", "relationships", ("vehicle_key",), parent="dim_vehicle", parent_key="vehicle_key"),
    Rule("fact_ev_registrations", "relationships", ("utility_key",), parent="dim_utility", parent_key="utility_key"),
)

BRONZE_REQUIRED = ("dol_vehicle_id", "el_batch_id", "vin_1_10", "model_year", "make", "ev_type", "state")


def rules_for(table: str) -> list[Rule]:
    return [r for r in QUALITY_RULES if r.table == table]


def layer_tables(landing: DataFrame) -> dict[str, DataFrame]:
    """Full builds of every checked table from a landing table."""
    b = bronze(landing)
    s = silver(b)
    c = current(s)
    return {"bronze_ev_data": b, "silver_ev_data": s, **gold(c)}


def bronze_row_rules(bronze_rows: DataFrame, duplicated: Column) -> dict[str, Column]:
    """Per-row rule breaches of bronze: not-null columns, accepted types, and repeated keys."""
    rules: dict[str, Column] = {f"not_null:{c}": F.col(c).isNull() for c in BRONZE_REQUIRED}
    rules["accepted_values:ev_type"] = F.col("ev_type").isNotNull() & ~F.col("ev_type").isin(*EV_TYPES)
    rules["unique_combination"] = duplicated
    return rules


def columns_of(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]
