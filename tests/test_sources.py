"""Declared schemas on read, and the quarantine of unusable shapes."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from zonekit.sources.schemas import SCHEMAS
from zonekit.sources.tables import SchemaMismatch, read_declared, read_table
from zonekit.sources.workspace import new_folder


def test_type_mismatch_fails_the_read(spark):
    good = read_table(spark, data_dir("odd"), "county_projects")
    path = new_folder(spark, "test-bad-list")
    # Made up for the test: the id column written as text instead of a number.
    good.withColumn("project_id", F.col("project_id").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, SCHEMAS["county_projects"])


def test_missing_column_fails_the_read(spark):
    path = new_folder(spark, "test-short-list")
    read_table(spark, data_dir("odd"), "storm_projects").drop("modified_at").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, SCHEMAS["storm_projects"])
