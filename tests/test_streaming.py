"""Tests for streams that process input files incrementally, with restarts between batches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storefeed.streaming.deliveries import CompletionStream
from storefeed.streaming.facts import (
    CurrentStockStream,
    IngestStream,
    SnapshotStream,
    SupplierSalesStream,
)
from tests.building import make_arrow_table, days
from tests.comparing import values


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def write_inbox_file(stream, inbox, rows):
    pq.write_table(
        make_arrow_table(stream.source_table, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


@pytest.fixture
def feed(inbox, monkeypatch):
    """Return a helper that writes a file, crashes the stream after the batch is applied, then restarts it.

    Spark replays the micro-batch after such a crash, so every test using this fixture also checks idempotency.
    """

    def process_with_replay(stream, rows):
        original_apply = stream.apply

        def apply_and_crash(batch_df, load_id):
            original_apply(batch_df, load_id)
            raise RuntimeError("power cut")

        write_inbox_file(stream, inbox, rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(stream, "apply", apply_and_crash)
            stream.drain(inbox)
        stream.drain(inbox)
        return stream.read()

    return process_with_replay


def test_snapshots_include_late_rows_without_rewriting_other_periods(
    warehouse_of, root, inbox, feed
):
    stream = SnapshotStream(
        warehouse_of(dim_day=days(20240201, 20240301, 20240305)), root, chunk_size=1
    )
    assert stream.read().isEmpty()
    write_inbox_file(
        stream,
        inbox,
        [{}, dict(day_key=20240201), dict(day_key=None), dict(day_key=-1)],
    )
    stream.drain(inbox)
    february_versions = stream.snapshots.current(["202402"]).versions
    # Truncate the processed file: later batches must not need to reread its facts.
    (inbox / "0.parquet").write_bytes(b"")
    assert "loaded_at" not in stream.cells.read().columns

    snapshot_df = feed(stream, [{}, dict(day_key=20240301)])
    assert values(snapshot_df, "Periodo", "RowNum", "chunk_number", "Cantidad") == [
        ("202402", 1, 1, 10),
        ("202403", 1, 1, 10),
        ("202403", 2, 2, 20),
    ]
    assert stream.snapshots.current(["202402"]).versions == february_versions


def test_ingest_deduplicates_rows_across_batches(spark, root, feed):
    stream = IngestStream(spark, root)
    first_batch = [{}, {}, dict(day_key=None), dict(warehouse_id=None)]
    feed(stream, first_batch)
    assert values(
        feed(stream, [*first_batch, dict(quantity=1), dict(loaded_at="2024-03-07")])
    ) == [
        ("202403", date(2024, 3, 6), "landed", 2, 11),
        ("202403", date(2024, 3, 6), "null_key", 1, 10),
        ("202403", date(2024, 3, 7), "landed", 1, 10),
        ("none", date(2024, 3, 6), "bad_day", 1, 10),
    ]


def test_supplier_totals_count_each_fact_once_per_group_including_late_data(
    warehouse_of, root, feed
):
    warehouse = warehouse_of(
        dim_product=[{}, {}],
        supplier_group=[{}, dict(group_id=7, group_name="MOLINOS")],
    )
    stream = SupplierSalesStream(warehouse, root)
    feed(stream, [{}, {}, dict(day_key=None), dict(product_id=99)])
    totals_df = feed(stream, [dict(quantity=None, loaded_at="2025-01-01")])
    assert values(totals_df) == [
        (20240305, group_id, 3, 20, 300, datetime(2025, 1, 1)) for group_id in (7, 252)
    ]


def test_current_stock_applies_corrections_and_ignores_earlier_dates(spark, root, feed):
    stream = CurrentStockStream(spark, root)
    feed(
        stream,
        [
            {},
            dict(branch_id=-2),
            dict(day_key=20240332),
            dict(day_key=20240306, quantity=None),
        ],
    )
    late_row = dict(loaded_at="2024-04-01", quantity=3)
    stock_df = feed(
        stream, [dict(late_row, day_key=20240304), dict(late_row, branch_id=-2)]
    )
    assert values(stock_df, "branch_id", "stock_date", "quantity") == [
        (-2, date(2024, 3, 5), 3),
        (1, date(2024, 3, 5), 10),
    ]


def test_increased_chunk_count_retracts_completion_until_all_chunks_succeed(
    spark, root, feed
):
    stream = CompletionStream(spark, root)
    failure = dict(
        attempt_id=2,
        chunk_number=2,
        total_chunks=2,
        http_status=None,
        sent_at="2024-03-09",
    )
    success = dict(attempt_id=3, chunk_number=2, sent_at="2024-03-11")
    assert values(feed(stream, [{}]), "total_chunks") == [1]
    assert feed(stream, [failure]).isEmpty()
    assert values(
        feed(
            stream,
            [failure, success, dict(success, attempt_id=4, sent_at="2024-03-12")],
        )
    ) == [(1, "ventas", 2, datetime(2024, 3, 9), datetime(2024, 3, 11), 1)]


def test_streams_sharing_a_root_each_process_every_file(spark, root, inbox):
    streams = [IngestStream(spark, root), CurrentStockStream(spark, root)]
    write_inbox_file(streams[0], inbox, [{}])
    for stream in streams:
        stream.drain(inbox)
    assert [values(stream.read(), "quantity") for stream in streams] == [[10], [10]]


def test_running_stream_processes_inbox_files_and_stays_active(spark, root, inbox):
    stream = CurrentStockStream(spark, root)
    for product_id in (1, 2):
        write_inbox_file(stream, inbox, [dict(product_id=product_id)])
    query = stream.start(inbox, interval="100 milliseconds", files_per_batch=1)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(stream.read(), "product_id") == [1, 2]
    assert stream.table.current().loads == {"stream": 1}


def test_current_stock_appends_batches_and_compacts_at_folder_limit(
    spark, root, inbox, monkeypatch
):
    monkeypatch.setattr(CurrentStockStream, "MOST_FOLDERS", 3)
    stream = CurrentStockStream(spark, root)
    folders = []
    for quantity in (1, 3, 2):
        write_inbox_file(stream, inbox, [dict(quantity=quantity)])
        stream.drain(inbox)
        folders.append(stream.table.current().folders_of())
    assert list(map(len, folders)) == [1, 2, 1] and folders[1][0] == folders[0][0]
    assert values(stream.table.read(), "quantity") == [3]


@pytest.mark.parametrize(
    "kind",
    [
        SnapshotStream,
        SupplierSalesStream,
        IngestStream,
        CurrentStockStream,
        CompletionStream,
    ],
)
def test_schema_mismatch_reports_file_name_and_leaves_output_unchanged(
    spark, warehouse_of, root, inbox, kind
):
    stream = kind(
        warehouse_of() if kind in (SnapshotStream, SupplierSalesStream) else spark, root
    )
    write_inbox_file(stream, inbox, [{}])
    arrow_table = make_arrow_table(stream.source_table, [{}])
    missing_col, mistyped_col = arrow_table.column_names[:2]
    pq.write_table(
        arrow_table.set_column(1, mistyped_col, [["1"]]).drop_columns(missing_col),
        inbox / "odd [1].parquet",
    )
    error_pattern = (
        rf"odd \[1].parquet: column {missing_col} is missing.*{mistyped_col} is string"
    )
    with pytest.raises(StreamingQueryException, match=error_pattern):
        stream.drain(inbox)
    assert stream.read().isEmpty()

    if kind is CurrentStockStream:
        pq.write_table(
            make_arrow_table(stream.source_table, [dict(product_id=2)]),
            inbox / "odd [1].parquet",
        )
        stream.drain(inbox)
        assert values(stream.read(), "product_id") == [1, 2]


def test_partial_aggregates_are_compacted_only_when_day_reaches_folder_limit(
    warehouse_of, root, inbox, monkeypatch
):
    monkeypatch.setattr(SnapshotStream, "MOST_FOLDERS", 3)
    stream = SnapshotStream(warehouse_of(), root)
    for partial_sums in ([10], [10, 10], [30]):
        write_inbox_file(stream, inbox, [{}])
        stream.drain(inbox)
        assert values(stream.cells.read(), "Cantidad") == partial_sums
        assert values(stream.read(), "Cantidad") == [sum(partial_sums)]
