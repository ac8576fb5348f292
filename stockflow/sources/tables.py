"""The input tables and their schemas.

Reading with a declared schema skips footer sampling for schema inference, which matters
when a table is thousands of files, and fails fast when an input changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.layouts import AMAZON_COLUMNS, FLIPKART_COLUMNS, MEESHO_COLUMNS


def _text(cols) -> str:
    return ", ".join(f"{c} string" for c in cols)


COMPONENT_CELLS = ", ".join(f"sku{i} string" for i in range(1, 15))

TABLE_SCHEMAS = {
    "export_files": "file_id bigint, file_path string, shop string, header string, "
                    "uploaded_at timestamp_ntz, size_bytes bigint",
    "meesho_lines": "file_id bigint, row_no bigint, " + _text(MEESHO_COLUMNS),
    "flipkart_lines": "file_id bigint, row_no bigint, " + _text(FLIPKART_COLUMNS),
    "amazon_lines": "file_id bigint, row_no bigint, " + _text(AMAZON_COLUMNS),
    "sku_sheet": "row_no bigint, sku string, msku string",
    "combo_sheet": "row_no bigint, combo string, " + COMPONENT_CELLS,
    "inventory_sheet": "row_no bigint, product_name string, msku string, opening_stock string, "
                       "buffer_stock string, unit_cost string, selling_price string",
    "stock_movements": "seq bigint, msku string, movement_type string, quantity_change bigint, "
                       "reference_id string, notes string, created_at timestamp_ntz",
    "questions": "question_id bigint, asked_at timestamp_ntz, question string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` from `<folder>/<name>.parquet`, with its declared schema when known."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
