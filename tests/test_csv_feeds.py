"""Feed CSV files read back exactly: every field, NULLs, quotes and line order."""

from __future__ import annotations

import csv

import duckdb

from randflow.schemas import FEEDS
from randflow.sources.feeds import csv_feed_tables


def write_feed_files(tables_dir: str, folder) -> dict[str, list[tuple]]:
    """Write each raw feed table as CSV files named after their source files."""
    expected = {}
    con = duckdb.connect()
    for spec in FEEDS.values():
        rows = con.execute(f"SELECT {', '.join(spec.names)}, line_no FROM '{tables_dir}/{spec.table}.parquet' "
                           f"ORDER BY source_file_name, line_no").fetchall()
        by_file = {}
        for row in rows:
            by_file.setdefault(row[spec.names.index("source_file_name")], []).append(row)
        out = []
        for name, file_rows in by_file.items():
            with open(folder / name, "w", newline="", encoding="utf-8") as f:
                writer = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
                writer.writerow(spec.names)
                for i, row in enumerate(file_rows, start=1):
                    writer.writerow(["" if v is None else v for v in row[:-1]])
                    out.append(tuple(row[:-1]) + (i,))
        expected[spec.table] = out
    return expected


def test_feed_files_round_trip(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    expected = write_feed_files(tables_dir, tmp_path)
    for table, df in csv_feed_tables(spark, str(tmp_path)).items():
        spec = next(s for s in FEEDS.values() if s.table == table)
        got = sorted(map(tuple, df.select(*spec.names, "line_no").collect()), key=repr)
        assert got == sorted(expected[table], key=repr), table
