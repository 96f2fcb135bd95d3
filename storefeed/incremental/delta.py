"""Delta exports: export only the changed extract rows instead of re-exporting whole months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions.measures import or_zero
from storefeed.functions.periods import month_label
from storefeed.functions.text import fingerprint
from storefeed.operators.joins import union_all
from storefeed.operators.spreading import tasks_for
from storefeed.plans.datasets import INVENTORY, ROW_ID, SALES, Dataset
from storefeed.plans.dimensions import PRODUCT_LABELS
from storefeed.plans.extracts import extract_rows
from storefeed.sources.warehouse import Source, Warehouse
from storefeed.storage import files
from storefeed.storage.scratch import materialize, resolve_output_folder, scratch_scope
from storefeed.storage.tables import Load, Partitioning, VersionedTable

DEFAULT_BASELINE_CLOCK = datetime(2024, 3, 15)

# Each bucket takes one bit of a broadcast bitmap, so this caps the bitmap at 4 MiB.
CHECKSUM_BUCKETS = 2**25


def _filter_changed_buckets(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows of two unioned snapshots that may differ in ``columns``, and their count.

    Rows are bucketed by period and product. Rows that are identical in both snapshots cancel out
    of the bucket's 128-bit XOR checksum, so buckets with a zero checksum can be skipped.
    """
    bucket = F.pmod(
        fingerprint(["period", *PRODUCT_LABELS]), F.lit(CHECKSUM_BUCKETS)
    ).cast("int")
    word_index = F.shiftright("_bucket", 6).alias("_word")
    mask = F.expr("shiftleft(1L, _bucket % 64)")
    df = df.withColumn("_bucket", bucket)
    checksum = (
        F.bit_xor(fingerprint(columns, seed)).alias(name)
        for seed, name in enumerate(("high", "low"))
    )
    changed_df = (
        df.groupBy("_bucket")
        .agg(*checksum, F.count("*").alias("rows"))
        .filter("high != 0 OR low != 0")
    )
    bitmap = materialize(
        changed_df.groupBy(word_index).agg(
            F.bit_or(mask).alias("_bits"), F.sum("rows").alias("rows")
        )
    )
    (row_count,) = bitmap.select(or_zero(F.sum("rows"))).first()
    joined_df = df.select("*", word_index).join(
        F.broadcast(bitmap.drop("rows")), "_word"
    )
    return (
        joined_df.filter(mask.bitwiseAND(F.col("_bits")) != 0).drop(
            "_bucket", "_word", "_bits"
        ),
        row_count,
    )


def extract_changes(old: DataFrame, new: DataFrame, dataset: Dataset) -> DataFrame:
    """Diff two snapshots of an extract into 'insert', 'update' and 'delete' rows.

    Rows are matched on the grain using null-safe equality. Each change has ``day_key``, the raw
    barcode (no default applied), the partner columns, the previous measures as ``old_<measure>``,
    and a two-part row ID that is stable across changes.

    The snapshots are repartitioned by period and product. A product's rows are contiguous in a stored
    snapshot and stay contiguous in the shuffle and the delta, so their repeated strings compress well.
    """
    measures = [measure.name for measure in dataset.measures]
    combined_df = union_all(
        [old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))]
    )
    combined_df, row_count = _filter_changed_buckets(
        combined_df, [*dataset.grain, *measures]
    )
    is_new = F.col("is_new")
    old_measures, new_measures = (
        F.when(
            F.bool_or(side),
            F.struct(
                *(F.max(F.when(side, F.col(name))).alias(name) for name in measures)
            ),
        )
        for side in (~is_new, is_new)
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        combined_df.repartition(
            tasks_for(combined_df.sparkSession, row_count), "period", *PRODUCT_LABELS
        )
        .groupBy("period", *dataset.grain)
        .agg(old_measures.alias("old"), new_measures.alias("new"))
        .filter("NOT new <=> old")
        .select(
            change_type.alias("change_type"),
            "period",
            *dataset.grain,
            "new.*",
            "old",
            *dataset.row_id(),
        )
        .select(
            "change_type",
            "day_key",
            "barcode",
            *dataset.partner_columns(),
            *(F.col("old")[name].alias(f"old_{name}") for name in measures),
            *ROW_ID,
        )
    )


class DeltaFeed:
    """A change feed that stores the latest snapshot of an extract and the numbered deltas leading to it.

    Delta ``n`` is stored in ``<root>/<tipo>_delta/<n>``, partitioned by month, and stays pending
    until the partner's receipt of it is acknowledged. Later deltas never overwrite it.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset):
        self._spark = spark
        self._dataset = dataset
        self._folder = f"{root}/{dataset.tipo}_delta"
        self.state = VersionedTable(
            spark, f"{root}/{dataset.tipo}_state", Partitioning("month", month_label())
        )

    def set_baseline(self, warehouse: Warehouse) -> None:
        """Store the extract for all periods as the baseline snapshot that the partner already has."""
        version = self.state.write(extract_rows(warehouse, self._dataset))
        self.state.commit(
            version, replacing=None, load=Load("baseline", version.base.number + 1)
        )

    @scratch_scope()
    def advance(
        self, warehouse: Warehouse, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Write the next delta, commit the new snapshot and return the delta.

        With ``periods``, only those yyyyMM months are read and compared. A delta is published when
        the snapshot is committed, so after a crash it is either pending or rewritten on retry.
        """
        version = self.state.write(extract_rows(warehouse, self._dataset, periods))
        new_df = self.state.scan(version.folders.values(), version.schema)
        changes_df = extract_changes(self.state.read(periods), new_df, self._dataset)
        delta_df = self.delta(version.base.number + 1).replace(changes_df)
        self.state.commit(version, replacing=periods)
        return delta_df

    def delta(self, delta_number: int) -> VersionedTable:
        """Return the table that stores the given delta."""
        return VersionedTable(
            self._spark, f"{self._folder}/{delta_number:06d}", self.state.partitioning
        )

    def pending(self) -> range:
        """Return the unacknowledged delta numbers in the order they must be applied."""
        return range(self._acknowledged() + 1, self.state.current().number + 1)

    def pending_changes(self) -> DataFrame:
        """Compact the pending deltas into at most one net change per row. At least one must be pending."""
        pending = self.pending()
        if len(pending) == 1:
            return self.delta(pending[0]).read().drop(*ROW_ID)
        deltas_df = union_all(
            self.delta(number).read().withColumn("number", F.lit(number))
            for number in pending
        )
        first_last = (
            agg(F.struct("*"), "number").alias(name)
            for name, agg in (("first", F.min_by), ("last", F.max_by))
        )
        measures = [measure.name for measure in self._dataset.measures]
        in_old = F.col("first.change_type") != "insert"
        in_new = F.col("last.change_type") != "delete"
        measures_changed = F.expr(
            " OR ".join(f"NOT first.old_{name} <=> last.{name}" for name in measures)
        )
        change = F.col("last").withField(
            "change_type",
            F.when(~in_old, "insert").when(~in_new, "delete").otherwise("update"),
        )
        for name in measures:
            change = change.withField(f"old_{name}", F.col(f"first.old_{name}"))
        compacted_df = (
            deltas_df.groupBy(*ROW_ID)
            .agg(*first_last)
            .filter((in_old != in_new) | measures_changed)
        )
        return (
            compacted_df.select(change.alias("change"))
            .select("change.*")
            .drop("number", *ROW_ID)
        )

    def acknowledge(self, delta_number: int) -> None:
        """Record that the partner has applied all deltas up to and including ``delta_number``."""
        if delta_number > self.state.current().number:
            raise ValueError(f"there is no delta {delta_number} yet")
        if delta_number > self._acknowledged():
            files.publish_json(
                self._spark,
                f"{self._folder}/_acknowledged/{delta_number:06d}",
                delta_number,
            )

    def _acknowledged(self) -> int:
        last_acknowledged = int(
            files.last_name(self._spark, f"{self._folder}/_acknowledged") or 0
        )
        return max(last_acknowledged, self.state.current().loads.get("baseline", 0))


def _export_delta(
    warehouse: Warehouse, dataset: Dataset, root: str | None, since: datetime
) -> DataFrame:
    feed = DeltaFeed(
        warehouse.spark, resolve_output_folder(warehouse.spark, root), dataset
    )
    if not feed.state.current().number:
        feed.set_baseline(warehouse.as_of(since))
    feed.advance(warehouse)
    return feed.pending_changes()


def sales_delta_export(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    since: datetime = DEFAULT_BASELINE_CLOCK,
) -> DataFrame:
    """Export the sales rows that are new or changed since the last acknowledged snapshot under ``root``.

    If there is no snapshot yet, the facts loaded before ``since`` form the baseline. Deletes only
    occur if facts are removed or labels change between two calls.
    """
    return _export_delta(
        Warehouse.open(spark, source), SALES, root, since
    ).withColumnsRenamed(
        {
            "old_Cantidad": "old_cantidad",
            "old_Cajas": "old_cajas",
            "old_ValorVenta": "old_valor_venta",
        }
    )


def inventory_delta_export(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    since: datetime = DEFAULT_BASELINE_CLOCK,
) -> DataFrame:
    """Export the inventory rows that are new or changed. See ``sales_delta_export`` for details."""
    return _export_delta(Warehouse.open(spark, source), INVENTORY, root, since)
