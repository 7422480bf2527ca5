"""Aggregate definitions for the four dashboard views, shared by full and incremental refreshes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.config import FUNNEL_STAGES
from ienami.functions.hexgrid import MEDIUM, with_centre
from ienami.operators.summaries import Measure, Summary

_CONTRACT_MONTH = {"report_month": "trunc(contract_date, 'month')"}
_N_CONTRACTS = {"n_contracts": Measure("count", "contract_id")}

# Source: contracts.
KPI = Summary(
    dimensions={**_CONTRACT_MONTH, "office_id": "office_id"},
    measures={
        **_N_CONTRACTS,
        "total_settled_price": Measure("sum", "settled_price"),
        "avg_settled_price": Measure("avg", "settled_price"),
        "avg_commission_rate": Measure("avg", "try_divide(commission, settled_price)"),
    },
)

# Source: contracts enriched with the property's medium-resolution grid cell and type.
PRICE_HEATMAP = Summary(
    dimensions={
        "cell_q": "cell_q",
        "cell_r": "cell_r",
        **_CONTRACT_MONTH,
        "property_type": "property_type",
    },
    measures={**_N_CONTRACTS, "avg_settled_price": Measure("avg", "settled_price")},
)

# Source: contracts enriched with the property's hazard type and area code.
HAZARD_DISCOUNT = Summary(
    dimensions={
        **_CONTRACT_MONTH,
        "hazard_type": "hazard_type",
        "area_code": "area_code",
    },
    measures={
        **_N_CONTRACTS,
        "total_discount_amount": Measure("sum", "discount_amount"),
        "avg_discount_rate": Measure(
            "avg", "try_divide(discount_amount, listing_price)"
        ),
    },
)

# Source: inquiries, aggregated into one count column per stage.
_STAGE_COUNT_COLUMNS = {
    stage: f"n_stage_{index}" for index, stage in enumerate(FUNNEL_STAGES)
}
FUNNEL = Summary(
    dimensions={
        "report_month": "trunc(inquiry_date, 'month')",
        "office_id": "office_id",
    },
    measures={
        name: Measure("count", "inquiry_id", f"funnel_stage = '{stage}'")
        for stage, name in _STAGE_COUNT_COLUMNS.items()
    },
)

# Won and lost are terminal stages.
_NEXT_STAGE = dict(pairwise(FUNNEL_STAGES[:-1]))


def build_heatmap_points(heatmap: DataFrame) -> DataFrame:
    """Add each cell's centre coordinates to the `PRICE_HEATMAP` output for plotting."""
    return with_centre(heatmap, MEDIUM)


def build_funnel_links(funnel: DataFrame) -> DataFrame:
    """Unpivot the `FUNNEL` output to one row per non-empty stage, with its conversion rate to the next stage.

    Inquiries are counted only at their current stage, so a rate may exceed 1. The first stage uses all inquiries as
    its denominator, since every inquiry starts there.
    """
    stage_counts = {stage: F.col(name) for stage, name in _STAGE_COUNT_COLUMNS.items()}

    def build_link(stage: str) -> Column:
        next_stage = _NEXT_STAGE.get(stage)
        n_next = stage_counts[next_stage] if next_stage else F.lit(None).cast("bigint")
        denominator = (
            sum(stage_counts.values())
            if stage == FUNNEL_STAGES[0]
            else stage_counts[stage]
        )
        return F.struct(
            F.lit(stage).alias("funnel_stage"),
            stage_counts[stage].alias("n_inquiries"),
            F.lit(next_stage).cast("string").alias("next_stage"),
            n_next.alias("n_next"),
            F.try_divide(n_next, denominator).alias("conversion_rate"),
        )

    return funnel.select(
        *FUNNEL.key, F.inline(F.array(*map(build_link, FUNNEL_STAGES)))
    ).filter(F.col("n_inquiries") > 0)
