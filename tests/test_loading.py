"""Tests for the landing zone, warehouse tables and incremental loads. Edge-case strings and malformed lines are synthetic."""

import os
import random
import time
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ienami.models import silver
from ienami.models.dashboards import KPI
from ienami.operators.quality import RuleViolation, enforce_rules
from ienami.plans.quality import checks
from ienami.sources import warehouse as storage
from ienami.sources.folders import Folder
from ienami.sources.landing import CORRUPT_RECORD_COLUMN, Landing
from ienami.sources.raw import CONTRACTS, INQUIRIES, OFFICES
from ienami.sources.warehouse import Warehouse
from ienami.streaming.bronze import load_bronze, read_bronze, stream_bronze
from ienami.streaming.documents import DocumentIndex
from ienami.streaming.silver import load_silver, upsert_batch, read_silver
from ienami.streaming.totals import IncrementalAggregate
from tests.support import (
    NOON,
    assert_same_rows,
    collect_as_map,
    make_drop_date,
    raw_table,
    read_rows,
    collect_rows,
    write_tables,
)


def make_feed_df(spark, feed, rows):
    return spark.createDataFrame(raw_table(feed.raw_table, rows), feed.schema)


def random_contracts(count):
    rng = random.Random(3)
    return [
        {
            "contract_id": rng.choice([None, *range(12)]),
            "office_id": rng.choice([None, 1, 2]),
            "contract_date": rng.choice(["2024-01-31", "2025-02-01", "2025-02-30"]),
            "settled_price": str(rng.randint(1, 5500)),
            "commission": rng.choice([None, 7, 100]),
            "updated_at": NOON + timedelta(hours=hour),
        }
        for hour in rng.sample(range(count), count)
    ]


def test_csv_round_trip_preserves_strings(spark):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "a",
        "😊",
        "\N{LINE SEPARATOR}",
        "\N{BOM}",
    ]
    texts = [
        None,
        "\\N",
        "null",
        *("".join(parts) for parts in product(fragments, repeat=3)),
        "長" * 200_000,
    ]
    rows = [
        {"inquiry_id": n, "memo": text, "topic_label": text}
        for n, text in enumerate(texts)
    ]
    landing = Landing(spark)
    landing.export(INQUIRIES, make_feed_df(spark, INQUIRIES, rows))
    assert_same_rows(landing.read(INQUIRIES), rows)


def test_csv_round_trip_preserves_numbers_and_timestamps(spark):
    timestamps = [
        datetime(1500, 3, 1),
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, float("inf"), float("-inf")]
    rows = [
        {"office_id": -(2**63), "lat": lat, "updated_at": timestamp}
        for lat in numbers
        for timestamp in timestamps
    ]
    landing = Landing(spark)
    landing.export(OFFICES, make_feed_df(spark, OFFICES, rows))
    assert sorted(
        map(repr, collect_rows(landing.read(OFFICES).select(*rows[0])))
    ) == sorted(map(repr, rows))


def test_reexport_overwrites_only_matching_drop_date(spark):
    landing = Landing(spark)
    for ids_by_day in ({1: 10, 2: 20}, {2: 21}):
        rows = [
            {"contract_id": contract_id, "drop_date": make_drop_date(day)}
            for day, contract_id in ids_by_day.items()
        ]
        landing.export(CONTRACTS, make_feed_df(spark, CONTRACTS, rows))
    assert collect_as_map(landing.read(CONTRACTS), "contract_id", "drop_date") == {
        10: make_drop_date(1),
        21: make_drop_date(2),
    }


def test_corrupt_record_is_ingested_once_in_bronze_and_rejected_in_silver(
    spark, tmp_path
):
    export_dir = tmp_path / "landing" / "offices" / "export-000001"
    export_dir.mkdir(parents=True)
    header = (
        "office_id,office_name,business_type,prefecture,municipality,lat,lng,updated_at"
    )
    malformed_line = "2,b,,,,north,139,2025-01-01 00:00:00"
    (export_dir / "offices.csv").write_bytes(
        f"{header}\r\n1,a,,,,35,139,2025-01-01 00:00:00\r\n{malformed_line}\r\n".encode()
    )
    landing = Landing(spark, tmp_path / "landing")
    warehouse = Warehouse(spark)
    for _ in range(2):
        load_bronze(landing, warehouse, [OFFICES])
        load_silver(stream_bronze(warehouse, OFFICES), warehouse, OFFICES)

    valid_row, corrupt_row = (
        read_bronze(warehouse, OFFICES).orderBy("office_id").collect()
    )
    assert (
        valid_row[CORRUPT_RECORD_COLUMN] is None
        and corrupt_row[CORRUPT_RECORD_COLUMN].strip() == malformed_line
    )
    assert (
        valid_row._source_file.endswith("offices.csv")
        and valid_row._loaded_at
        and valid_row._load_no == 1
    )
    assert collect_as_map(read_silver(warehouse, OFFICES), "office_id", "lat") == {
        1: 35.0
    }
    assert collect_as_map(warehouse["dq_offices"].read(), "rule_name", "n_failed") == {
        "id_present": 0,
        "line_ok": 1,
    }


def test_out_of_order_batches_match_full_recompute_of_table_and_totals(
    spark, monkeypatch, at_either_size
):
    monkeypatch.setattr(storage, "MAX_PARTS", 4)
    rows = random_contracts(90)
    warehouse = Warehouse(spark)
    totals = IncrementalAggregate(warehouse, "totals", KPI, CONTRACTS.silver_table)
    for batch_index, start in enumerate([0, 15, 30, 15, 45, 60, 75]):
        upsert_batch(
            warehouse,
            CONTRACTS,
            make_feed_df(spark, CONTRACTS, rows[start : start + 15]),
        )
        if batch_index not in (1, 4):
            totals.refresh()

    expected_df = silver.get_latest_valid_records(
        CONTRACTS, make_feed_df(spark, CONTRACTS, rows)
    )
    assert_same_rows(read_silver(warehouse, CONTRACTS), expected_df)
    assert_same_rows(totals.read(), KPI.compute(expected_df))
    assert warehouse[CONTRACTS.silver_table].changes(3, 4).isEmpty()
    assert warehouse[CONTRACTS.silver_table].superseded_folders()


def test_upsert_without_valid_rows_leaves_table_unchanged(spark, at_either_size):
    warehouse = Warehouse(spark)
    for contract_id in (1, None):
        upsert_batch(
            warehouse,
            CONTRACTS,
            make_feed_df(spark, CONTRACTS, [{"contract_id": contract_id}]),
        )
    assert collect_as_map(
        read_silver(warehouse, CONTRACTS), "contract_id", "settled_price"
    ) == {1: 4000}


def test_group_key_update_removes_empty_group_without_rewriting_unaffected_groups(
    spark,
):
    warehouse = Warehouse(spark)
    totals = IncrementalAggregate(warehouse, "totals", KPI, CONTRACTS.silver_table)
    initial_batch = [
        {"contract_id": 1, "office_id": 1},
        {"contract_id": 2, "office_id": 2},
    ]
    for batch in (
        initial_batch,
        [{"contract_id": 1, "office_id": None, "drop_date": make_drop_date(2)}],
    ):
        upsert_batch(warehouse, CONTRACTS, make_feed_df(spark, CONTRACTS, batch))
        totals.refresh()
    totals.refresh()

    assert collect_as_map(totals.read(), "office_id", "n_contracts") == {None: 1, 2: 1}
    assert totals.table.version == 2
    assert collect_as_map(
        totals.table.changes(1, 2), "office_id", storage.SIGN_COLUMN
    ) == {1: -1, None: 1}


def test_stream_recovers_without_duplicates_after_failure_between_silver_and_totals(
    spark, monkeypatch
):
    landing = Landing(spark)
    warehouse = Warehouse(spark)
    totals = IncrementalAggregate(warehouse, "totals", KPI, CONTRACTS.silver_table)
    rows = random_contracts(40)

    def load():
        load_silver(landing.stream(CONTRACTS), warehouse, CONTRACTS, [totals])

    def raise_storage_error():
        raise OSError("storage went away")

    landing.export(CONTRACTS, make_feed_df(spark, CONTRACTS, rows[:20]))
    load()
    landing.export(CONTRACTS, make_feed_df(spark, CONTRACTS, rows[20:]))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="storage went away"
    ):
        patch.setattr(totals, "refresh", raise_storage_error)
        load()
    load()

    assert_same_rows(
        totals.read(),
        KPI.compute(
            silver.get_latest_valid_records(
                CONTRACTS, make_feed_df(spark, CONTRACTS, rows)
            )
        ),
    )
    dq_metrics_df = warehouse["dq_contracts"].read().filter("rule_name = 'id_present'")
    assert [row.n_passed + row.n_failed for row in dq_metrics_df.collect()] == [20, 20]


def test_failed_write_leaves_table_unchanged(spark):
    table = Warehouse(spark)["numbers"]
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="no good"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "no good").isNull())
        )
    assert (table.version, table.read().count()) == (1, 3)


def test_task_retries_after_write_do_not_create_duplicates(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor went away")

    table = Warehouse(spark)["numbers"]
    table.append(
        spark.range(100_000, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )
    )
    assert tuple(table.read().agg(F.count("id"), F.count_distinct("id")).first()) == (
        100_000,
        100_000,
    )


def test_rule_violation_reports_failed_rule_name(spark):
    with pytest.raises(RuleViolation, match="rule small failed for 2 rows"):
        enforce_rules(
            spark.range(5),
            {"small": F.col("id") < 3, "present": F.col("id").isNotNull()},
        )


def test_quality_gate_resumes_after_failed_drop_is_repaired(spark, tmp_path):
    def run_gate(name, contract_ids):
        rows = [
            {"contract_id": contract_id, "drop_date": make_drop_date(day)}
            for day, contract_id in enumerate(contract_ids, 1)
        ]
        report_df = checks.expectation_fail_gate(
            spark, write_tables(tmp_path / name, raw_contracts=rows), str(tmp_path)
        )
        return [(row.outcome, row.n_published) for row in sorted(report_df.collect())]

    assert run_gate("broken", [1, None, 3]) == [
        ("published", 1),
        ("failed", 0),
        ("blocked", 0),
    ]
    assert run_gate("repaired", [1, 2, 3]) == [("published", 1)] * 3


def test_union_of_valid_and_quarantined_rows_equals_input(spark, rough_dir, tmp_path):
    checks.quarantine_invalid_rows(spark, rough_dir, str(tmp_path))
    warehouse = Warehouse(spark, tmp_path)
    combined_df = (
        warehouse["valid_contracts"]
        .read()
        .union(warehouse["quarantine_contracts"].read().drop("failed_rules"))
    )
    assert_same_rows(combined_df, read_rows(rough_dir, "raw_contracts"))


def test_invalid_update_preserves_previous_valid_version(spark):
    rows = [
        {"contract_id": 1},
        {"contract_id": 1, "contract_date": "soon", "updated_at": NOON + timedelta(1)},
    ]
    valid_df = silver.get_latest_valid_records(
        CONTRACTS, make_feed_df(spark, CONTRACTS, rows)
    )
    assert collect_as_map(valid_df, "contract_id", "contract_date") == {
        1: date(2025, 3, 1)
    }


def backdate_files(*paths):
    for path in paths:
        os.utime(path, (time.time() - 365 * 86400,) * 2)


def test_backdated_csv_file_is_loaded_exactly_once(spark, tmp_path):
    landing = Landing(spark, tmp_path / "landing")
    warehouse = Warehouse(spark)
    for office_id in (1, 2, 3):
        landing.export(
            OFFICES, make_feed_df(spark, OFFICES, [{"office_id": office_id}])
        )
        backdate_files(*tmp_path.glob("landing/offices/export-000002/*.csv"))
        load_bronze(landing, warehouse, [OFFICES])
    assert sorted(
        row.office_id for row in read_bronze(warehouse, OFFICES).collect()
    ) == [1, 2, 3]


def test_streams_ingest_backdated_bronze_and_document_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for record_id in (1, 2):
        office = {"office_id": record_id}
        document = {"file_path": f"pdf/{record_id}.pdf", "page_texts": ["題\n文"]}
        for folder, table, row in (
            ("bz_offices", "raw_offices", office),
            ("inbox", "doc_texts", document),
        ):
            (tmp_path / folder).mkdir(exist_ok=True)
            pq.write_table(
                raw_table(table, [row]), tmp_path / folder / f"{record_id}.parquet"
            )
        backdate_files(*tmp_path.glob("*/2.parquet"))
        load_silver(stream_bronze(warehouse, OFFICES), warehouse, OFFICES)
        DocumentIndex(warehouse).sync(Folder(spark, tmp_path / "inbox"))
    assert (
        read_silver(warehouse, OFFICES).count()
        == DocumentIndex(warehouse).chunks().count()
        == 2
    )


def test_upsert_of_old_record_reads_and_rewrites_only_affected_key_ranges(
    spark, monkeypatch, as_if_large
):
    def get_key_ranges(files):
        return {file.partition("_range=")[2].partition("/")[0] for file in files}

    monkeypatch.setattr(storage, "KEYS_PER_RANGE", 10)
    monkeypatch.setattr(storage, "MAX_PARTS", 2)
    warehouse = Warehouse(spark)
    table = warehouse[CONTRACTS.silver_table]
    upsert_batch(
        warehouse,
        CONTRACTS,
        make_feed_df(
            spark,
            CONTRACTS,
            [{"contract_id": contract_id} for contract_id in range(45)],
        ),
    )
    files_before = set(table.read().inputFiles())
    files_read = set()
    original_amend = storage.Table.amend

    def amend_spy(self, changes, *args, **kwargs):
        files_read.update(file for file in changes.inputFiles() if "_range=" in file)
        original_amend(self, changes, *args, **kwargs)

    monkeypatch.setattr(storage.Table, "amend", amend_spy)
    batch = [
        {
            "contract_id": contract_id,
            "settled_price": "7",
            "drop_date": make_drop_date(2),
        }
        for contract_id in (3, 45)
    ]
    upsert_batch(warehouse, CONTRACTS, make_feed_df(spark, CONTRACTS, batch))
    files_after = set(table.read().inputFiles())
    assert get_key_ranges(files_read) == get_key_ranges(files_after - files_before) == {
        "0",
        "4",
    } and get_key_ranges(files_before - files_after) == {"0"}
    assert collect_as_map(
        table.read(), "contract_id", "settled_price"
    ) == dict.fromkeys(range(45), 4000) | {3: 7, 45: 7}
