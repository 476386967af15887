"""Archived pages read back.  All pages are made up."""

from zonekit.llm.warc import read_archives, write_archives
from zonekit.sources.workspace import new_folder


def test_the_smallest_id_of_equal_pages_holds_the_payload(spark):
    long, other = "<p>same</p>" * 20, "<p>other</p>" * 20
    pages = {5: long, 3: long, 9: long, 4: other, 1: "short", 2: "short", 6: None, 7: "", 8: "é" * 60, 10: "é" * 60}
    table = spark.createDataFrame([(i, f"https://x.org/a%20{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    rows = read_archives(spark, write_archives(table, new_folder(spark, "test-warc"), "2020-01-01T00:00:00Z")).collect()
    got = {r["id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["target_uri"]) for r in rows}
    refers = {5: 3, 9: 3, 10: 8}
    assert len(rows) == len(pages)
    assert got == {
        i: ("revisit" if i in refers else "response", refers.get(i), len((h or "").encode()), f"https://x.org/a%20{i}")
        for i, h in pages.items()
    }
