"""Test metric views, marts and masking against hand-calculated values. All people and places are fictional."""

from datetime import date

import pytest
from pytest import approx

from ienami.cli import discover_jobs
from ienami.config import MAX_FLOOD_SCENARIO
from ienami.datasets import Datasets
from tests.support import box, collect_as_map, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # Properties 1 to 4 are ordered west to east. Each zone covers property 1 through the ID in its last field.
    zones = [
        ("landslide", 2, "特別警戒区域", None, 1),
        ("landslide", 1, "警戒区域", None, 2),
        ("flood", 1, "浅い", MAX_FLOOD_SCENARIO, 3),
        ("flood", 5, "深い", "計画規模", 4),
    ]
    walk_minutes = [5, 6, 10, 11, 15, 16, None]
    addresses = [
        "東京都北区桜二丁目3-4",
        "大阪府南市緑町１２番地",
        "番地のない所",
        None,
        "",
        "5丁目",
        "愛知県東町",
    ]
    # Fields: customer ID, property ID, listing price, settled price, discount and commission.
    sales = [
        (1, 1, 1000, 500, 500, 50),
        (1, 1, 10_000, 9000, 1000, 180),
        (2, 2, 2000, 2000, None, None),
    ]
    sales += [
        (2, 3, 4000, 3000, 1000, 90),
        (2, 4, 4000, 4000, 0, 0),
        (None, 99, 4000, 4000, 0, 400),
    ]
    stages_by_office = {
        1: ["反響", "内見", "申込", "申込", "申込", "成約", "失注", "失注"],
        2: ["反響", "成約"],
    }
    phones = [
        "090-1234-5678",
        "０３（１２３４）５６７８",
        "1234",
        "なし",
        None,
        "12345",
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        zone_polygons=[
            dict(
                zip(("layer", "class_code", "class_name", "scenario"), zone),
                polygon_id=polygon_id,
            )
            | {"rings": [box(139, 35.49, 139.005 + 0.01 * zone[-1], 35.51)]}
            for polygon_id, zone in enumerate(zones)
        ],
        raw_properties=[
            {
                "property_id": n,
                "lng": 139 + 0.01 * n,
                "walk_minutes": minutes,
                "address": address,
                "area_code": "13101",
            }
            | {
                "property_type": "戸建",
                "status": "売出中",
                "listing_price": str(1000 * n),
                "listed_at": date(2026, 1, n),
            }
            for n, (minutes, address) in enumerate(zip(walk_minutes, addresses), 1)
        ],
        raw_contracts=[
            dict(
                zip(("customer_id", "property_id", "listing_price"), sale),
                contract_id=n,
                office_id=1,
            )
            | {
                "settled_price": str(sale[3]),
                "discount_amount": sale[4],
                "commission": sale[5],
            }
            for n, sale in enumerate(sales)
        ],
        raw_customers=[
            {
                "customer_id": n,
                "age": age,
                "phone": phone,
                "customer_name": None if n == 5 else "架空 太郎",
            }
            for n, (age, phone) in enumerate(zip([18, 29, 30, 59, 60, None], phones), 1)
        ],
        raw_inquiries=[
            {
                "inquiry_id": 10 * office_id + n,
                "office_id": office_id,
                "funnel_stage": stage,
            }
            for office_id, stages in stages_by_office.items()
            for n, stage in enumerate(stages)
        ],
    )


def answer(spark, data_dir, view, dimension, *measures):
    result_df = Datasets(spark, data_dir).metric_view(view).query([dimension], measures)
    return {row[0]: tuple(row)[1:] for row in result_df.collect()}


def test_sales_summary_uses_most_severe_hazard_and_averages_per_contract_rates(
    spark, data_dir
):
    measures = (
        "n_contracts",
        "avg_discount_rate",
        "avg_commission_rate",
        "commission_yield",
    )
    assert answer(spark, data_dir, "sales_summary", "hazard_type", *measures) == {
        "レッドゾーン": approx((2, (0.5 + 0.1) / 2, (0.1 + 0.02) / 2, 230 / 9500)),
        "イエローゾーン": (1, None, None, None),
        "浸水想定区域": approx((1, 0.25, 0.03, 0.03)),
        "ハザードなし": (1, 0, 0, 0),
    }


def test_walk_bands_include_upper_bound_and_nulls_fall_in_last_band(spark, data_dir):
    measures = ("n_properties", "avg_listing_price", "avg_days_on_market")
    assert answer(spark, data_dir, "property", "walk_band", *measures) == {
        "5分以内": (1, 1000, 4),
        "10分以内": (2, 2500, 2.5),
        "15分以内": (2, 4500, 0.5),
        "15分超": (2, 6500, -1.5),
    }


def test_age_bands_and_customers_without_contracts(spark, data_dir):
    measures = ("n_customers", "avg_total_settled_price", "avg_n_contracts")
    assert answer(spark, data_dir, "customer", "age_band", *measures) == {
        "20代": (2, (9500 + 9000) / 2, 2.5),
        "30代": (1, None, None),
        "50代": (1, None, None),
        "60代以上": (2, None, None),
    }


def test_funnel_rates_can_exceed_one_and_are_null_for_zero_denominator(spark, data_dir):
    rates = (
        "rate_kakyou_to_naiken",
        "rate_naiken_to_moushikomi",
        "rate_moushikomi_to_seiyaku",
    )
    assert answer(spark, data_dir, "funnel", "office_id", *rates) == {
        1: approx((1 / 8, 3, 1 / 3)),
        2: (0, None, None),
    }


def test_gold_marts(spark, data_dir):
    def run_mart(name, *columns):
        return sorted(
            map(
                tuple,
                discover_jobs()[f"gold_{name}"](spark, data_dir)
                .select(*columns)
                .collect(),
            )
        )

    assert run_mart(
        "office_monthly_sales", "n_contracts", "total_settled_price", "total_commission"
    ) == [(6, 22_500, 720)]
    assert run_mart("property_inventory", "n_properties", "total_listing_price") == [
        (7, 28_000)
    ]
    assert run_mart("market_linked_margin", "n_contracts", "avg_discount_rate") == [
        approx((5, 0.85 / 4))
    ]
    assert run_mart(
        "customer_rm_segment", "customer_id", "months_since_contact", "rm_segment"
    ) == [
        (1, 10, "cooling_low"),
        (2, 10, "cooling_low"),
    ]
    stddev = ((0.5**2 + 0.1**2 + 0.25**2) / 4 - 0.2125**2) ** 0.5
    assert run_mart("contract_discount_score", "contract_id", "discount_score")[
        0
    ] == approx((0, (0.5 - 0.2125) / stddev))


def test_heatmap_reports_monthly_contract_count_and_commission_rate(spark, data_dir):
    (row,) = discover_jobs()["office_month_heatmap"](spark, data_dir).collect()
    assert (row.m202503_contracts, row.m202503_commission_rate) == approx(
        (6, (0.1 + 0.02 + 0.03 + 0 + 0.1) / 5)
    )
    assert (row.m202504_contracts, row.m202504_commission_rate) == (0, None)


@pytest.mark.parametrize(
    "job, column, masked",
    [
        (
            "mask_customers",
            "phone",
            ["***-****-5678", "**（****）５６７８", "1234", "なし", None, "*2345"],
        ),
        ("mask_customers", "customer_name", ["***", "***", "***", "***", None, "***"]),
        (
            "mask_properties",
            "address",
            [
                "東京都北区桜二丁目***",
                "大阪府南市緑町***",
                "***",
                None,
                "***",
                "5丁目***",
                "***",
            ],
        ),
        ("mask_properties", "lat", [None] * 7),
    ],
)
def test_masks_pii_for_analyst_and_viewer_roles(spark, data_dir, job, column, masked):
    df = discover_jobs()[job](spark, data_dir)
    for role in ("analyst", "viewer"):
        assert collect_as_map(
            df.filter(df.role == role), df.columns[1], column
        ) == dict(enumerate(masked, 1))
