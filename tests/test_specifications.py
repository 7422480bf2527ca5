"""Tests that jobs match their SQL specification, where one exists, and handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ienami import specifications
from ienami.cli import discover_jobs
from ienami.sources.folders import materialize
from tests.support import assert_same_rows, specified, write_tables

JOBS = discover_jobs()
SPECIFIED_JOBS = [name for name in specifications.names() if name in JOBS]

# Expected row counts for reports that produce rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "bronze_master_ingest": 54,
    "duplicate_key_audit": 8,
    "enrichment_run": 9,
    "foreign_key_audit": 9,
    "geo_layers_run": 19,
    "governed_publish_run": 9,
    "metric_customer": 1,
    "metric_funnel": 1,
    "metric_property": 1,
    "metric_sales_summary": 1,
    "structured_medallion_run": 15,
    "warehouse_key_audit": 49,
}


def run_selected_jobs(request, spark, data_dir):
    """Return a future per job for selected tests using this fixture. Small jobs mostly wait, so they run concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: materialize(job(spark, data_dir)), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, rough_dir):
    return run_selected_jobs(request, spark, rough_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_matches_sql_spec(on_rough_tables, rough_dir, name):
    result_df = on_rough_tables[name].result()
    expected = specified(name, rough_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "flood_districts",
        "gold_contract_discount_score",
        "land_price_estimate",
        "metric_funnel",
        "metric_sales_summary",
        "nearest_land_prices",
        "office_coverage_gaps",
        "property_admin_area",
        "stale_listings",
        "vector_search",
        "zoning_hazard_overlaps",
    ],
)
def test_large_input_code_paths_match_sql_spec(spark, rough_dir, as_if_large, name):
    assert_same_rows(JOBS[name](spark, rough_dir), specified(name, rough_dir))


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"load_landing_zone"}))
def test_job_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
