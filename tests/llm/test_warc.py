"""Archives written and read back: every payload returns, and revisits find their response."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from randflow.llm.warc import assemble_captures, read_records, write_captures


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, tmp_path, compression):
    long = "é" * 60
    pages = [(5, "http://a.org/x y?q#f", long), (3, "http://b.org", long), (9, None, long), (1, "u", "short"), (2, "u", "short"),
             (4, "http://c.org/", None), (6, "http://d.org/", ""), (7, "http://e.org/", "a\r\n\r\nWARC/1.1\r\n\r\nb" * 50)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    write_captures(frame, str(tmp_path / "warc"), compression=compression, records_per_file=4)
    records = read_records(spark, str(tmp_path / "warc"))
    assert records.count() == 3 * len(pages)
    rows = {int(r.metadata.page_id): r for r in assemble_captures(records).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row, data = rows[page_id], (html or "").encode()
        revisit = page_id in (5, 9)
        assert row.capture.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (3 if revisit else None)
        assert bytes(row.capture.payload) == (b"" if revisit else data)
        assert row.capture.payload_digest == hashlib.sha256(data).hexdigest()
        assert row.request.concurrent_to == row.capture.record_id
    files = [p for p in (tmp_path / "warc").glob("part-*")]
    raw = b"".join(gzip.decompress(p.read_bytes()) if compression == "gzip" else p.read_bytes() for p in files)
    assert raw.startswith(b"WARC/1.1\r\nWARC-Type: ") and raw.endswith(b"\r\n\r\n")


def test_empty_table(spark, tmp_path):
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert assemble_captures(read_records(spark, str(tmp_path / "warc")).withColumn("n", F.lit(1))).collect() == []
