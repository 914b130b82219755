"""Typed scans of the input tables.

Each table is one Parquet dataset (a file or a folder of files) named after the
table inside a tables folder. Tables are always read with their declared
schema, never inferred, so a drifted file fails loudly instead of silently
changing types.

Code columns may hold ``''`` for "no value". Filters in this package treat
``''`` like NULL on the raw column, which keeps them pushed down to the Parquet
scan; :func:`blank_codes_to_null` normalizes the columns a result shows.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearstock.schemas import BLANK_CODES, INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet dataset of a table: a file or a folder named ``<table>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for the table.

    A stream source must name a folder or a pattern; the one-character class
    matches exactly the table's file or folder.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def blank_to_null(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.nullif(col, F.lit(""))


def blank_codes_to_null(df: DataFrame, table: str) -> DataFrame:
    """Turn ``''`` into NULL in the table's code columns that ``df`` carries."""
    codes = set(BLANK_CODES.get(table, ())) & set(df.columns)
    if not codes:
        return df
    return df.select(
        *[blank_to_null(c).alias(c) if c in codes else F.col(c) for c in df.columns]
    )


class Tables:
    """The input tables of one folder, each read lazily with its declared schema.

    ``paths`` places single tables elsewhere, such as fact tables written by the
    loaders next to dimension tables left where they are.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.paths = dict(paths or {})

    def read(self, name: str) -> DataFrame:
        if name in self.paths:
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.paths[name])
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def product_lines(self) -> DataFrame:
        return self.read("product_lines")

    @cached_property
    def product_groups(self) -> DataFrame:
        return self.read("product_groups")

    @cached_property
    def movement_types(self) -> DataFrame:
        return self.read("movement_types")

    @cached_property
    def movements(self) -> DataFrame:
        return self.read("movements")

    @cached_property
    def receipt_costs(self) -> DataFrame:
        return self.read("receipt_costs")

    @cached_property
    def consumption(self) -> DataFrame:
        return self.read("consumption")

    @cached_property
    def sales_docs(self) -> DataFrame:
        return self.read("sales_docs")

    @cached_property
    def sales_doc_lines(self) -> DataFrame:
        return self.read("sales_doc_lines")

    @cached_property
    def prices(self) -> DataFrame:
        return self.read("prices")

    @cached_property
    def balances(self) -> DataFrame:
        return self.read("balances")

    @cached_property
    def tiers(self) -> DataFrame:
        return self.read("tiers")


class FrameTables(Tables):
    """Tables given as DataFrames, for callers that already hold them."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, "")
        unknown = set(frames) - set(INPUT_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        for name, frame in frames.items():
            schema = INPUT_SCHEMAS[name]
            self.__dict__[name] = frame.select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
            )

    def read(self, name: str) -> DataFrame:
        if name in self.__dict__:
            return self.__dict__[name]
        raise KeyError(f"table {name} was not supplied")
