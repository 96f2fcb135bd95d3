"""DuckDB reference queries for the delta exports, used to test the Spark jobs."""

from collections.abc import Callable

from storefeed.plans.datasets import INVENTORY, SALES, Dataset
from storefeed.plans.sql import inventory_rows, sales_rows

_HIDDEN_KEYS = ("day_key", "barcode", "date_text")


def _delta(
    dataset: Dataset, rows: Callable[..., str], old_aliases: dict[str, str]
) -> str:
    hidden_keys = ", ".join(_HIDDEN_KEYS)
    baseline_query = rows(
        f"(FROM {dataset.fact_table} WHERE loaded_at < '2024-03-15')", more=hidden_keys
    )
    join_conditions = (
        f"now.{key} IS NOT DISTINCT FROM was.{key}"
        for key in (*_HIDDEN_KEYS, *dataset.labels)
    )
    change_conditions = (
        f"now.{measure} IS DISTINCT FROM was.{measure}" for measure in old_aliases
    )
    old_measures = (
        f"was.{measure} AS {alias}" for measure, alias in old_aliases.items()
    )
    return f"""
        SELECT if(was.RowNum IS NULL, 'insert', 'update') AS change_type, now.day_key, now.barcode,
            now.* EXCLUDE (RowNum, {hidden_keys}), {", ".join(old_measures)}
        FROM ({rows(more=hidden_keys)}) now LEFT JOIN ({baseline_query}) was ON {" AND ".join(join_conditions)}
        WHERE was.RowNum IS NULL OR {" OR ".join(change_conditions)}"""


SALES_DELTA_EXPORT = _delta(
    SALES,
    sales_rows,
    {"Cantidad": "old_cantidad", "Cajas": "old_cajas", "ValorVenta": "old_valor_venta"},
)

INVENTORY_DELTA_EXPORT = _delta(
    INVENTORY,
    inventory_rows,
    {measure.name: f"old_{measure.name}" for measure in INVENTORY.measures},
)
