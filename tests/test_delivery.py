"""Tests for chunk uploads, daily runs and restarts, and run history reports."""

import http.client
import io
from datetime import date, datetime

import pytest

from storefeed.delivery import history, sql
from storefeed.delivery.daily_run import ExportRun
from tests.building import days
from tests.comparing import values

CLOCK = datetime(2024, 3, 31, 23, 30)
CHUNK = dict(
    tipo="ventas",
    periodo="202403",
    chunk_number=2,
    total_chunks=7,
    file_name="a.parquet",
    delivery_key="k",
)


class FakeSocket(io.BytesIO):
    """Socket test double that records sent bytes and returns a canned response."""

    def __init__(self, response):
        super().__init__()
        self.answer = response
        self.sendall = self.write

    def makefile(self, mode):
        return io.BytesIO(self.answer)

    def close(self):
        pass


@pytest.fixture
def journal(tmp_path):
    return f"file:{tmp_path}/journal"


@pytest.fixture
def three_days(warehouse_of):
    """Return a factory for a warehouse with three sales rows of the given quantities and one inventory row."""
    day_keys = (20240305, 20240306, 20240307)
    return lambda *quantities: warehouse_of(
        dim_day=days(*day_keys),
        sales_fact=[
            dict(day_key=key, quantity=qty) for key, qty in zip(day_keys, quantities)
        ],
    )


def test_start_is_idempotent_for_same_timestamp(spark, root):
    with pytest.raises(FileNotFoundError):
        ExportRun(spark, root)
    first_run, second_run = (
        ExportRun.start(spark, root, period, 5, CLOCK) for period in ("auto", "202403")
    )
    assert first_run.run_id == second_run.run_id == ExportRun(spark, root).run_id
    with pytest.raises(ValueError, match="other settings"):
        ExportRun.start(spark, root, "auto", 6, CLOCK)


def test_missed_run_report_includes_stopped_sites_and_sites_without_valid_runs(
    spark, warehouse_of
):
    run_specs = [
        (1, "01-30", "9"),
        (1, "02-02", "9"),
        (1, "02-05", "9"),
        (2, "02-01", "9"),
        (3, "02-03", "0"),
    ]
    runs = [
        dict(
            run_id=run_id,
            site_id=site_id,
            started_at=f"2024-{day}",
            chunk_size_setting=chunk_size,
        )
        for run_id, (site_id, day, chunk_size) in enumerate(run_specs)
    ]
    warehouse = warehouse_of(export_runs=runs)
    assert values(history.missed_run_report(spark, warehouse)) == [
        (1, date(2024, 1, 31), date(2024, 2, 1), 2, True),
        (1, date(2024, 2, 3), date(2024, 2, 4), 2, False),
        (2, date(2024, 2, 2), date(2024, 2, 5), 4, False),
        (3, date(2024, 2, 3), date(2024, 2, 5), 3, False),
    ]
    january_report_df = history.missed_run_report(
        spark, warehouse, until=date(2024, 1, 31)
    )
    assert values(january_report_df, "site_id", "missed_days") == [(1, 1)]
