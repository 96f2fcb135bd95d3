"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from storefeed import cli
from storefeed.delivery.daily_run import ExportRun
from tests.building import make_arrow_table, write_tables
from tests.comparing import values


@pytest.fixture
def source(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), sales_fact=[{}, {}, dict(product_id=9)]
    )


@pytest.fixture
def run(capsys, root):
    """Return a helper that runs the CLI under the test root, checks the exit code and returns stdout lines."""

    def run_cli(*args, status=0):
        assert cli.main([*map(str, args), "--root", root]) == status
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_incomplete_run_fails_and_restart_completes_it(run, source, tmp_path):
    args_file = tmp_path / "settings"
    args_file.write_text(f"--source={source}\n--rehearse\n")
    inventory_table = make_arrow_table("inventory_fact", [{}])

    pq.write_table(
        inventory_table.drop_columns("tcp"), f"{source}/inventory_fact.parquet"
    )
    results = map(
        json.loads,
        run("daily", f"@{args_file}", "--period=202403", "--chunk-size=9", status=1),
    )
    assert {result["tipo"]: result["complete"] for result in results} == {
        "ventas": True,
        "inventario": False,
    }

    pq.write_table(inventory_table, f"{source}/inventory_fact.parquet")
    assert [
        json.loads(line)["delivered_chunks"] for line in run("restart", f"@{args_file}")
    ] == [1, 1]


def test_dry_run_cannot_restart_real_run(spark, run, source, root, caplog):
    ExportRun.start(spark, root, "202403", chunk_size=9)
    run("restart", "--source", source, "--rehearse", status=2)
    assert "no run" in caplog.text


def test_folders_lists_current_and_obsolete_exports_of_landed_data(
    spark, run, source, root
):
    run("land", "--source", source)
    (first_path,), (second_path,) = (
        run("export", "--landed", root, "--tipo=ventas", "--chunk-size=9")
        for _ in range(2)
    )
    assert values(spark.read.parquet(second_path), "Cantidad") == [20]
    assert run("folders", "ventas") == [second_path]
    (obsolete_path,) = run("folders", "ventas", "--obsolete")
    assert first_path == second_path and values(
        spark.read.parquet(obsolete_path), "Cantidad"
    ) == [20]


def test_export_copy_to_uses_delivery_file_names(run, source, tmp_path):
    run(
        "export",
        "--source",
        source,
        "--periods=202403",
        "--chunk-size=9",
        "--copy-to",
        tmp_path,
    )
    for pattern in (
        "ventas/venta_data_*_chunk_1.parquet",
        "inventario/inventario_data_*_chunk_1.parquet",
    ):
        assert [pq.read_metadata(path).num_rows for path in tmp_path.glob(pattern)] == [
            1
        ]


def test_table_command_exports_arbitrary_table(spark, run, source):
    (output_path,) = run(
        "table",
        "tills",
        f"--input={source}/sales_fact.parquet",
        "--order-by=day_key",
        "--chunk-size=2",
    )
    assert values(spark.read.parquet(output_path), "RowNum", "product_id") == [
        (1, 1),
        (2, 1),
        (3, 9),
    ]


def test_restatement_stays_pending_until_acknowledged(spark, run, source):
    run("restate", "--source", source, "--baseline")
    pq.write_table(
        make_arrow_table("dim_product", [dict(product_name="Arroz largo")]),
        f"{source}/dim_product.parquet",
    )
    summary_df = spark.read.parquet(*run("restate", "--source", source))
    assert values(summary_df, "tipo", "withdrawn_rows", "added_rows") == [
        ("inventario", 1, 1),
        ("ventas", 1, 1),
    ]
    changes_df = spark.read.parquet(*run("deltas", "ventas"))
    assert values(changes_df, "change_type", "PRODUCTO") == [
        ("delete", "Arroz"),
        ("insert", "Arroz largo"),
    ]
    assert run("deltas", "ventas", "--acknowledge=2") == []


def test_report_writes_result_and_side_tables(spark, run, source):
    (report_path,) = run("report", "dropped_fact_audit", "--source", source)
    assert values(spark.read.parquet(report_path), "outcome") == [
        "exported",
        "exported",
        "product",
    ]
    assert values(
        spark.read.parquet(*run("folders", "dropped/sales_fact")), "product_id"
    ) == [9]


def test_report_reads_settings_from_cli_args(spark, run, source, caplog):
    command = (
        "report",
        "supplier_sales_extract",
        "--source",
        source,
        "--period=202403",
    )
    run(*command, status=2)
    assert "needs --supplier-groups" in caplog.text
    assert [
        spark.read.parquet(*run(*command, "--supplier-groups", group_id)).count()
        for group_id in (7, 252)
    ] == [0, 1]


def test_merge_is_idempotent(spark, run, source):
    for _ in range(2):
        run(
            "merge",
            "sales_totals",
            f"--input={source}/sales_fact.parquet",
            "--load=monday",
        )
    assert values(spark.read.parquet(*run("folders", "sales_totals")), "fact_rows") == [
        1,
        2,
    ]


def test_stream_processes_available_input_files(spark, run, source, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    pq.write_table(make_arrow_table("sales_fact", [{}]), input_dir / "first.parquet")
    run("stream", "supplier_sales", "--source", source, "--inbox", input_dir)
    assert values(
        spark.read.parquet(*run("folders", "streams/supplier_sales/totals")), "group_id"
    ) == [252]


def test_invalid_settings_exit_with_usage_error(run, source, caplog):
    run("daily", "--source", source, "--rehearse", "--chunk-size=0", status=2)
    run("daily", "--rehearse", "--chunk-size=9", status=2)
    assert "chunk size" in caplog.text and "--source" in caplog.text
