"""The columns each input must have, with their declared types. Inputs may hold further columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from salescast.functions.money import AMOUNT_TYPE

TEXT = "string"
TIMESTAMP = "timestamp_ntz"

# The six tables behind the fact table; each is also a kind of CSV export.
SHOP_COLUMNS = {
    "shop_orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    "order_items": {
        "order_id": TEXT,
        "product_id": TEXT,
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
    },
    "order_payments": {"order_id": TEXT, "payment_value": AMOUNT_TYPE},
    "products": {"product_id": TEXT, "product_category_name": TEXT},
    "shop_customers": {
        "customer_id": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
}

# An order as it stood when it was exported, and a numbered message that carries such a version.
ORDER_VERSION_COLUMNS = {**SHOP_COLUMNS["shop_orders"], "exported_at": TIMESTAMP}
ORDER_UPDATE_COLUMNS = {"update_id": "bigint", **ORDER_VERSION_COLUMNS}

# A table of unparsed exports, one whole file per row.
CSV_FILE_COLUMNS = {"file_id": "bigint", "table_name": TEXT, "csv_text": TEXT}


def to_ddl(columns: Mapping[str, str]) -> str:
    """The schema text for a reader."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(rows: DataFrame, needed: Iterable[str], table: str) -> DataFrame:
    """Return ``rows``, or raise ``ValueError`` naming the needed columns they lack."""
    missing = [name for name in needed if name not in rows.columns]
    if missing:
        raise ValueError(
            f"Table {table} lacks the columns {missing}; it has {rows.columns}."
        )
    return rows
