"""Jobs over a table of web pages, ``pages.parquet`` (page_id, url, html)."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..sources.workspace import new_folder
from .url_rules import ALLOW, BLOCK, judge_urls
from .warc import read_archives, write_archives

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = read_archives(spark, write_archives(pages, new_folder(spark, "warc"), now))
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the crawl rules."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES, "page_id")
