"""Feed scans: CSV files or raw feed tables to typed rows.

A raw feed holds every field as text plus ``source_file_name`` and ``line_no``
(the data line's position in its file). :func:`scan_feed` types the fields by
the feed's :class:`~randflow.schemas.FeedSpec` and sets aside lines it cannot
type; those lines never reach validation or error counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from randflow.functions.columns import (byte_length, joined_text, parse_date, parse_decimal,
                                        parse_time)
from randflow.schemas import DATE, FEEDS, MONEY, NUMBER, TEXT, TIME, FeedSpec


@dataclass
class ScanResult:
    rows: DataFrame        # typed, well-formed lines with lineage and raw_record
    malformed: DataFrame   # feed, source_file_name, line_no


def _typed_field(field) -> tuple:
    """(typed value, well-formed flag) for one field of a feed."""
    raw = F.col(field.name)
    if field.kind == TEXT:
        value = raw
        ok = raw.isNull() | (byte_length(raw) <= field.width) if field.width else F.lit(True)
    else:
        value = {
            DATE: lambda: parse_date(raw),
            TIME: lambda: parse_time(raw),
            NUMBER: lambda: parse_decimal(raw, "decimal(38,10)"),
            MONEY: lambda: parse_decimal(raw, "decimal(10,2)"),
        }[field.kind]()
        ok = raw.isNull() | value.isNotNull()
    if field.required:
        ok = raw.isNotNull() & ok
    return value, ok


def scan_feed(raw: DataFrame, spec: FeedSpec) -> ScanResult:
    """Type a raw feed by ``spec``; one pass computes values and the well-formed flag."""
    typed, flags = [], []
    for field in spec.fields:
        value, ok = _typed_field(field)
        typed.append(value.alias(field.name))
        flags.append(ok)
    well_formed = flags[0]
    for ok in flags[1:]:
        well_formed = well_formed & ok
    tagged = raw.select(
        *typed,
        F.col("line_no"),
        joined_text(spec.raw_fields, spec.raw_sep).alias("raw_record"),
        well_formed.alias("_well_formed"),
    )
    rows = tagged.where(F.col("_well_formed")).drop("_well_formed")
    malformed = tagged.where(~F.col("_well_formed")).select(
        F.lit(spec.feed).alias("feed"), "source_file_name", "line_no")
    return ScanResult(rows, malformed)


def select_daily_feed(raw: DataFrame, spec: FeedSpec, run_date: dt.date) -> DataFrame:
    """The feed's rows of the file named for ``run_date``, all columns unchanged."""
    name = f"{spec.feed}_data_{run_date:%Y%m%d}.csv"
    return raw.where(F.col("source_file_name") == F.lit(name))


def with_file_position(rows: DataFrame) -> DataFrame:
    """Add the file name and split offset of each row of a file scan."""
    return rows.select("*", F.col("_metadata.file_name").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"))


def number_lines(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw feed layout with ``line_no``, counting data lines from 1 in each file.

    ``rows`` come straight from a file scan with :func:`with_file_position`.
    Each file split numbers its own rows in read order, and the splits are
    offset by the row counts of the splits before them in the same file, so
    no file is ever sorted or gathered in one task. Only one row per split
    is aggregated.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy("_file", "_block").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = rows.join(blocks, ["_file", "_block"])
    return numbered.select(
        *spec.names,
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
    )


def feed_csv_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in spec.fields])


def read_feed_files(spark: SparkSession, path: str, spec: FeedSpec,
                    glob: str | None = None) -> DataFrame:
    """Read CSV feed files into the raw feed layout (all text plus ``line_no``).

    Files have one header line and positional, optionally quoted fields; a
    missing or empty field is NULL. See :func:`number_lines` for ``line_no``.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(with_file_position(reader.schema(feed_csv_schema(spec)).csv(path)), spec)


def csv_feed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Raw feed tables read from the dated CSV files of a drop folder.

    Keys are the feed table names, so the result plugs into a store:
    ``TableSet(spark, core_dir).with_tables(**csv_feed_tables(spark, drop_dir))``.
    Each feed reads only files named ``<feed>_data_*.csv``.
    """
    return {spec.table: read_feed_files(spark, folder, spec, glob=f"{spec.feed}_data_*.csv")
            for spec in FEEDS.values()}
