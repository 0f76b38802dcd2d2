"""Archiving loaded feed files, with every attempt on record.

An attempt first notes its start, then copies the file's lines to a folder of
its own, reads the copy back to check it, and notes its end: no message, or
the reason why it failed. An attempt that has a start but no end was stopped;
the next call notes that as its end. A failed attempt leaves the file to be
loaded and archived again, and no copy or source file is ever removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from randflow.functions.columns import ts_lit

STOPPED = "stopped before the copy was checked"
NOTE_SCHEMA = "file_name string, source_dir string, target_dir string, archive_timestamp timestamp_ntz, error_message string"


def _note(spark: SparkSession, path: str, file_name: str, copy: str, when: dt.datetime, error: str | None = None) -> None:
    spark.range(1).select(
        F.lit(file_name).alias("file_name"), F.lit("DATA_IN").alias("source_dir"), F.lit(copy).alias("target_dir"),
        ts_lit(when).alias("archive_timestamp"), F.lit(error).cast("string").alias("error_message")).coalesce(1).write.mode(
        "append").parquet(path)


def _notes(spark: SparkSession, path: str) -> DataFrame:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    held = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
    return spark.read.schema(NOTE_SCHEMA).parquet(path) if held else spark.createDataFrame([], NOTE_SCHEMA)


def _content(rows: DataFrame) -> tuple:
    """Row count and a hash of all rows that does not depend on their order."""
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first())


def _copy(rows: DataFrame, path: str) -> str | None:
    """Copy a file's lines; returns what went wrong, if anything."""
    try:
        rows.write.mode("error").parquet(path)
        if _content(rows) != _content(rows.sparkSession.read.schema(rows.schema).parquet(path)):
            return "the copy differs from the file"
    except (PySparkException, Py4JJavaError) as problem:
        return str(problem).strip().splitlines()[0][:4000]
    return None


def archive_files(spark: SparkSession, files: dict[str, DataFrame], folder: str, notes: str, when: dt.datetime) -> DataFrame:
    """Copy each file's lines into ``folder``; returns the ledger rows of the attempts.

    ``files`` maps file names to their lines. ``notes`` is the folder of starts
    and ends; attempts found stopped there come back as failed ones.
    """
    started, ended = f"{notes}/started", f"{notes}/ended"
    copies = []
    for stopped in _notes(spark, started).join(_notes(spark, ended), "target_dir", "left_anti").collect():
        _note(spark, ended, stopped.file_name, stopped.target_dir, when, STOPPED)
        copies.append(stopped.target_dir)
    for name, rows in files.items():
        copy = f"{folder}/{name}_Processed/{uuid.uuid4().hex[:12]}"
        _note(spark, started, name, copy, when)
        _note(spark, ended, name, copy, when, _copy(rows, copy))
        copies.append(copy)
    return _notes(spark, ended).where(F.col("target_dir").isin(copies))
