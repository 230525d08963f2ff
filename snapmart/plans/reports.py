"""Reports over the registration star schema.

Every report that reads the star aggregates the fact by the dimension keys it
needs before joining the dimensions (``rollup_star``), so the joins move one
row per key combination instead of one row per vehicle. Shares divide by a
scalar total computed once, and top-k lists rank with the filter directly on
``rank()`` so each map task forwards only its local leaders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.star import period_change, rank_within, rollup_star
from snapmart.plans import registrations as reg


@dataclass(frozen=True)
class Gold:
    """The four gold tables of one build."""

    dim_location: DataFrame
    dim_vehicle: DataFrame
    dim_utility: DataFrame
    fact: DataFrame

    @classmethod
    def from_current(cls, current_rows: DataFrame) -> Gold:
        g = reg.gold(current_rows)
        return cls(g["dim_location"], g["dim_vehicle"], g["dim_utility"], g["fact_ev_registrations"])

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "location_key": self.dim_location,
            "vehicle_key": self.dim_vehicle,
            "utility_key": self.dim_utility,
        }

    def star(self) -> DataFrame:
        return reg.star(self.fact, self.dim_location, self.dim_vehicle, self.dim_utility)

    def rollup(self, by, uses=(), aggs=(), name="registrations") -> DataFrame:
        return rollup_star(self.fact, self.dimensions, by, "registration_count", name, uses, aggs)

    def total(self):
        """Sum of all registrations as a scalar subquery."""
        return self.fact.agg(F.sum("registration_count")).scalar()


def _rows_where(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_rows"))), F.lit(0)).cast("bigint")


def registrations_by_year_and_ev_type(g: Gold) -> DataFrame:
    return g.rollup(["model_year", "ev_type"])


def registrations_by_year(g: Gold) -> DataFrame:
    return g.rollup(["model_year"])


def registrations_year_over_year(g: Gold) -> DataFrame:
    """Change against exactly the previous calendar model year; gaps give NULL."""
    years = registrations_by_year(g).where(F.col("model_year").isNotNull())
    out = period_change(years, "model_year", "registrations")
    return out.select(
        "model_year",
        "registrations",
        F.col("change").cast("bigint").alias("change"),
        F.col("percent").alias("pct_change"),
    )


def registrations_by_make(g: Gold) -> DataFrame:
    return g.rollup(["make"], uses=["model"], aggs=[F.count_distinct("model").cast("bigint").alias("models")])


def registrations_by_county(g: Gold) -> DataFrame:
    return g.rollup(["state", "county"])


def registrations_by_city(g: Gold) -> DataFrame:
    """Per (state, county, city); ``locations`` counts the location keys of each group.

    The fact is reduced by location key first, so the distinct count runs over
    dimension-sized input.
    """
    reduced = g.fact.groupBy("location_key").agg(F.sum("registration_count").alias("_m"))
    joined = reduced.join(g.dim_location.select("location_key", "state", "county", "city"), "location_key")
    return joined.groupBy("state", "county", "city").agg(
        F.sum("_m").cast("bigint").alias("registrations"),
        F.count_distinct("location_key").cast("bigint").alias("locations"),
    )


def registrations_by_utility(g: Gold) -> DataFrame:
    return g.rollup(["electric_utility"])


def registrations_by_eligibility(g: Gold) -> DataFrame:
    out = g.rollup(["cafv_type", "ev_type"])
    return out.withColumn("share", F.col("registrations").cast("double") / g.total().cast("double"))


def make_year_over_year(g: Gold) -> DataFrame:
    per = g.rollup(["make", "model_year"]).where(F.col("model_year").isNotNull())
    out = period_change(per, "model_year", "registrations", by=["make"])
    return out.select(
        "make",
        "model_year",
        "registrations",
        F.col("change").cast("bigint").alias("change"),
        F.col("percent").alias("pct_change"),
    )


def top_models_by_county(g: Gold, top: int = 3) -> DataFrame:
    per = g.rollup(["state", "county", "make", "model"])
    return rank_within(per, ["state", "county"], "registrations", top).select(
        "state", "county", "make", "model", "registrations", "rank"
    )


def top_models(g: Gold, top: int = 10) -> DataFrame:
    per = g.rollup(["make", "model"])
    ranked = rank_within(per, [], "registrations", top)
    share = F.col("registrations").cast("double") / g.total().cast("double")
    return ranked.select("make", "model", "registrations", "rank", share.alias("share"))


def bev_share_by_county(g: Gold) -> DataFrame:
    out = g.rollup(
        ["state", "county"],
        uses=["ev_type"],
        aggs=[
            _rows_where(F.col("ev_type") == F.lit(reg.BEV)).alias("bev"),
            _rows_where(F.col("ev_type") == F.lit(reg.PHEV)).alias("phev"),
            F.sum("_rows").cast("bigint").alias("total"),
        ],
    )
    return out.select(
        "state", "county", "bev", "phev", "total",
        (F.col("bev").cast("double") / F.col("total").cast("double")).alias("bev_share"),
    )


def ev_type_share_by_year(g: Gold) -> DataFrame:
    is_bev = F.col("ev_type") == F.lit(reg.BEV)
    is_phev = F.col("ev_type") == F.lit(reg.PHEV)
    out = g.rollup(
        ["model_year"],
        uses=["ev_type"],
        aggs=[
            _rows_where(is_bev).alias("bev"),
            _rows_where(is_phev).alias("phev"),
            _rows_where(F.col("ev_type").isNull() | ~(is_bev | is_phev)).alias("other"),
            F.sum("_rows").cast("bigint").alias("total"),
        ],
    )
    return out.select(
        "model_year", "bev", "phev", "other", "total",
        (F.col("bev").cast("double") / F.col("total").cast("double")).alias("bev_share"),
    )


def registrations_by_location(g: Gold) -> DataFrame:
    counts = g.fact.groupBy("location_key").agg(F.count(F.lit(1)).cast("bigint").alias("registrations"))
    return g.dim_location.join(counts, "location_key", "inner").select(
        "location_key", *reg.LOCATION_ATTRS, "latitude", "longitude", "registrations"
    )


def registrations_by_legislative_district(g: Gold) -> DataFrame:
    return g.rollup(
        ["legislative_district"],
        uses=["zip_code"],
        aggs=[F.count_distinct("zip_code").cast("bigint").alias("zip_codes")],
    )


def out_of_state_registrations(g: Gold) -> DataFrame:
    """Registrations whose recorded state is not the home state (NULL state included)."""
    out_of_state = g.dim_location.where(
        F.col("state").isNull() | (F.col("state") != F.lit(reg.HOME_STATE))
    )
    dims = {**g.dimensions, "location_key": out_of_state}
    return rollup_star(
        g.fact,
        dims,
        ["state"],
        "registration_count",
        uses=["latitude"],
        aggs=[_rows_where(F.col("latitude").isNotNull()).alias("with_location")],
    )


def range_by_make_year(current_rows: DataFrame) -> DataFrame:
    """Researched ranges (above 0) per make and model year; 0 and NULL are excluded."""
    researched = F.col("electric_range") > 0
    rng = F.when(researched, F.col("electric_range"))
    return current_rows.groupBy("make", "model_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        F.count_if(researched).cast("bigint").alias("researched"),
        F.avg(rng).alias("avg_range"),
        F.min(rng).cast("int").alias("min_range"),
        F.max(rng).cast("int").alias("max_range"),
    )


def approx_median_range_by_make(current_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lower median of researched ranges per make from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so a make holding a large share of rows costs no more
    memory than a small one. Its rank error is at most ``n / accuracy``.
    """
    rows = current_rows.where(F.col("electric_range") > 0)
    return rows.groupBy("make").agg(
        F.count(F.lit(1)).cast("bigint").alias("researched"),
        F.percentile_approx("electric_range", 0.5, accuracy).cast("double").alias("median_range"),
    )


def approx_distinct_vehicles_by_county(bronze_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle ids per (state, county) over all batches.

    The sketch is merged from partial aggregates, so a county holding a third
    of all rows is not sent to one task as raw ids.
    """
    return bronze_rows.groupBy("state", "county").agg(
        F.approx_count_distinct("dol_vehicle_id", rsd).cast("double").alias("vehicles")
    )


def utility_share_by_county(g: Gold) -> DataFrame:
    """Each utility's live registrations within a county and its share of the county's total.

    The fact is reduced to (county, utility) first, so the window that sums a
    county runs over one row per utility of that county.
    """
    per = g.rollup(["state", "county", "electric_utility"])
    county_total = F.sum("registrations").over(Window.partitionBy("state", "county"))
    return per.withColumn("county_share", F.col("registrations").cast("double") / county_total.cast("double"))
