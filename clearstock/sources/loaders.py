"""Loaders: raw input files to clean, typed tables.

Each loader reads its files with the declared schema (never inferred), turns
``''`` into NULL in code columns, drops re-sent copies where the table has a
key, and writes the clean table. Rerunning on the same files, also after a
stop, writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearstock.schemas import INPUT_SCHEMAS
from clearstock.sources.tables import blank_codes_to_null, table_path


def _load(
    spark: SparkSession, table: str, source: str, target: str, *, dedupe: bool, order: tuple[str, ...]
) -> DataFrame:
    schema = INPUT_SCHEMAS[table]
    clean = blank_codes_to_null(spark.read.schema(schema).parquet(source), table)
    if dedupe:
        # Re-sent rows are exact copies, so whole-row distinct keeps one per key.
        clean = clean.distinct()
    # Sorting each file (no extra shuffle) keeps Parquet row-group statistics
    # narrow on the columns later filters use, so single-item and date-bounded
    # reads skip most row groups.
    clean.sortWithinPartitions(*order).write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def load_movements(spark: SparkSession, source: str, target: str) -> DataFrame:
    """The clean stock ledger: one row per movement id; nothing else changes."""
    return _load(spark, "movements", source, target, dedupe=True, order=("item_id", "moved_at"))


def load_consumption(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Monthly consumption as a typed table; it has no key, so every row stays."""
    return _load(spark, "consumption", source, target, dedupe=False, order=("year", "month", "item_id"))


def load_sales_docs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sales document headers: one row per document key, empty codes as NULL."""
    return _load(spark, "sales_docs", source, target, dedupe=True, order=("issued_at",))


def load_sales_doc_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sales document lines: one row per line key, values unchanged."""
    return _load(spark, "sales_doc_lines", source, target, dedupe=True, order=("doc_type", "series", "doc_no"))


LOADERS = {
    "movements": load_movements,
    "consumption": load_consumption,
    "sales_docs": load_sales_docs,
    "sales_doc_lines": load_sales_doc_lines,
}


def load_inputs(spark: SparkSession, tables_dir: str, target_dir: str) -> dict[str, str]:
    """Load the raw fact tables of ``tables_dir`` into ``target_dir``; returns their new paths.

    Jobs reading the loaded tables can set ``deduplicate=False``: every movement,
    document and line is held once. Target tables that already exist are
    refused, never replaced: load each delivery into a new folder.
    """
    paths = {}
    for name, loader in LOADERS.items():
        paths[name] = table_path(target_dir, name)
        loader(spark, table_path(tables_dir, name), paths[name])
    return paths
