"""Reading the raw tables from a folder of Parquet tables."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.schemas import TABLE_SCHEMAS

PARQUET_TABLES = list(TABLE_SCHEMAS)


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast the declared columns to their declared types; other columns pass through.

    A declared column that is missing is an error, not a silent NULL.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    declared = {f.name.lower(): f for f in schema.fields}
    cols = []
    for c in df.columns:
        field = declared.get(c.lower())
        if field is None or df.schema[c].dataType == field.dataType:
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).cast(field.dataType).alias(c))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy access to the five raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def filings(self) -> DataFrame:
        return read_table(self.spark, self.root, "contribution_filings")

    @cached_property
    def voters(self) -> DataFrame:
        return read_table(self.spark, self.root, "voter_registrations")

    @cached_property
    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.root, "election_calendar")

    @cached_property
    def zip_county(self) -> DataFrame:
        return read_table(self.spark, self.root, "zip_county")

    @cached_property
    def rules(self) -> DataFrame:
        return read_table(self.spark, self.root, "career_rules")

    @cached_property
    def rule_list(self):
        """The career rules, read once in rule_no order."""
        from donorlens.functions.rules import load_rules
        return load_rules(self.rules)
