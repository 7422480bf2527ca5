"""Reports on office performance, coverage gaps and site selection."""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ienami.config import AS_OF, RED_ZONE
from ienami.datasets import Datasets
from ienami.functions.business import days_on_market, month_start_before, month_start
from ienami.functions.hexgrid import (
    CELL_COLUMNS,
    MEDIUM,
    explode_grid_disk,
    with_cell,
    with_centre,
)
from ienami.models import dashboards
from ienami.operators.proximity import join_nearest
from ienami.operators.ranking import top_n_overall, with_rank_counts
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize

register_pickle_by_value(__name__)

SERVICE_RADIUS_M = 3000.0
SITE_COVERAGE_RINGS = 3

_SITE_SCHEMA = pa.schema(
    [
        ("site_no", pa.int32()),
        *(
            (name, pa.int64())
            for name in (*CELL_COLUMNS, "n_cells", "n_inquiries", "n_served")
        ),
    ]
)


def office_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by monthly contract count, including those with none, and flag two consecutive declines."""
    data = Datasets(spark, data_dir)
    sales = data.contracts.groupBy(
        "office_id", month_start("contract_date").alias("sales_month")
    ).agg(F.count("*").alias("n_contracts"))
    months = sales.agg(
        F.sequence(
            F.min("sales_month"), F.max("sales_month"), F.expr("interval 1 month")
        )
    ).scalar()
    month_spine = data.offices.select(
        "office_id", F.explode(months).alias("sales_month")
    )
    counts = month_spine.join(sales, ["office_id", "sales_month"], "left").fillna(
        {"n_contracts": 0}
    )

    office_window = Window.partitionBy("office_id").orderBy("sales_month")
    current, lag_1, lag_2 = (
        F.lag("n_contracts", months_back).over(office_window)
        for months_back in range(3)
    )
    return with_rank_counts(
        materialize(counts), ["sales_month"], "n_contracts", ["office_id"]
    ).select(
        *("office_id", "sales_month", "n_contracts"),
        (F.col("n_above") + 1).cast("int").alias("month_rank"),
        (current - lag_1).alias("month_change"),
        F.coalesce((current < lag_1) & (lag_1 < lag_2), F.lit(False)).alias(
            "declining"
        ),
    )


def office_month_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot each office's contract counts and commission rates for the last twelve months into a heatmap matrix."""
    months = [
        month_start_before(as_of, months_back).strftime("m%Y%m")
        for months_back in range(12, 0, -1)
    ]
    kpis = dashboards.KPI.compute(Datasets(spark, data_dir).contracts)
    return (
        kpis.withColumn("month", F.date_format("report_month", "'m'yyyyMM"))
        .groupBy("office_id")
        .pivot("month", months)
        .agg(
            F.max("n_contracts").alias("contracts"),
            F.max("avg_commission_rate").alias("commission_rate"),
        )
        .fillna(0, subset=[f"{month}_contracts" for month in months])
    )


def red_zone_slowest_offices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, top: int = 5
) -> DataFrame:
    """Return the offices with the highest average days on market for properties in special landslide zones."""
    data = Datasets(spark, data_dir)
    days = days_on_market(as_of)
    office_stats = (
        data.rated_properties.where(F.col("hazard_type") == RED_ZONE)
        .dropna(subset=["office_id", "listed_at"])
        .groupBy("office_id")
        .agg(
            F.count("*").alias("n_properties"),
            F.avg(days).alias("avg_days_on_market"),
            F.max(days).alias("max_days_on_market"),
        )
    )
    slowest = top_n_overall(
        office_stats, [F.desc("avg_days_on_market"), "office_id"], top, "slowness_rank"
    )
    return slowest.join(data.offices, "office_id", "left").select(
        "office_id",
        "slowness_rank",
        "office_name",
        "n_properties",
        "avg_days_on_market",
        "max_days_on_market",
    )


def _find_unserved_cells(data: Datasets) -> DataFrame:
    inquiry_counts = data.inquiries.groupBy("property_id").count()
    properties = with_cell(data.properties, MEDIUM).join(inquiry_counts, "property_id")
    demand = with_centre(
        properties.groupBy(*CELL_COLUMNS).agg(F.sum("count").alias("n_inquiries")),
        MEDIUM,
        "lat",
        "lng",
    )
    offices = data.offices.select(
        F.col("office_id").alias("nearest_office_id"), "lat", "lng"
    ).dropna()
    nearest = join_nearest(demand, offices, CELL_COLUMNS, ties=["nearest_office_id"])
    distance = F.col("distance_m")
    return materialize(nearest.where(distance.isNull() | (distance > SERVICE_RADIUS_M)))


def office_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells more than three kilometres from the nearest office by inquiry count."""
    gaps = with_rank_counts(
        _find_unserved_cells(Datasets(spark, data_dir)), [], "n_inquiries", CELL_COLUMNS
    )
    return gaps.select(
        *CELL_COLUMNS,
        "n_inquiries",
        "nearest_office_id",
        "distance_m",
        (F.col("n_above") + 1).alias("gap_rank"),
    )


def choose_office_sites(
    spark: SparkSession, data_dir: str, n_sites: int = 10
) -> DataFrame:
    """Greedily select office sites from unserved cells, covering the most remaining demand at each step.

    Spark scores all candidates once. Selecting a site only lowers scores within twice its coverage radius, so the
    shortlist always retains an unaffected candidate that outranks every excluded one. The result therefore matches
    greedy selection over all candidates, and the shortlist size depends only on `n_sites`.
    """
    gaps = _find_unserved_cells(Datasets(spark, data_dir)).select(
        *CELL_COLUMNS, "n_inquiries"
    )
    candidates = (
        explode_grid_disk(gaps, SITE_COVERAGE_RINGS)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.bool_or(F.col("ring") == 0).alias("is_gap"),
            F.sum("n_inquiries").alias("score"),
            F.collect_list(F.array("from_q", "from_r", "n_inquiries")).alias("reach"),
        )
        .where("is_gap")
    )
    overlap_rings = 2 * SITE_COVERAGE_RINGS
    n_overlap_cells = 1 + 3 * overlap_rings * (overlap_rings + 1)
    shortlist = (
        candidates.orderBy(F.desc("score"), *CELL_COLUMNS)
        .limit((n_sites - 1) * n_overlap_cells + 1)
        .coalesce(1)
    )
    sites = shortlist.mapInArrow(
        lambda batches: _select_sites_greedily(batches, n_sites),
        from_arrow_schema(_SITE_SCHEMA),
    )
    total_demand = gaps.agg(F.sum("n_inquiries")).scalar()
    return sites.withColumn("served_share", F.col("n_served") / total_demand).drop(
        "n_served"
    )


def _select_sites_greedily(
    batches: Iterator[pa.RecordBatch], n_sites: int
) -> Iterator[pa.RecordBatch]:
    unserved_by_site = {
        (row["cell_q"], row["cell_r"]): {
            (q, r): demand for q, r, demand in row["reach"]
        }
        for batch in batches
        for row in batch.to_pylist()
    }
    sites, n_served = [], 0
    while len(sites) < n_sites and any(unserved_by_site.values()):
        best_site = min(
            unserved_by_site,
            key=lambda cell: (-sum(unserved_by_site[cell].values()), cell),
        )
        served = unserved_by_site[best_site]
        n_served += sum(served.values())
        sites.append(
            dict(
                zip(
                    _SITE_SCHEMA.names,
                    (
                        len(sites) + 1,
                        *best_site,
                        len(served),
                        sum(served.values()),
                        n_served,
                    ),
                )
            )
        )
        for site, coverage in unserved_by_site.items():
            unserved_by_site[site] = {
                cell: demand for cell, demand in coverage.items() if cell not in served
            }
    yield pa.RecordBatch.from_pylist(sites, _SITE_SCHEMA)
