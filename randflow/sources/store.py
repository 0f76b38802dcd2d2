"""A store that one job leaves for the next.

A job writes its tables to new folders and publishes them at the end, all at
once: a small version file names, for every table, the folders that hold it.
Readers follow the latest version, so a job that stops halfway changes nothing,
and a step that is published is never done again. Folders that no version
names are left over from such a stop.

Snapshots (subscribers, tariffs, enrolments, invoices) are replaced; usage,
history, payments, notifications and logs only grow. The tables that a store
starts from stay where they are and are read in place.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from randflow.schemas import (CDR_COLUMNS, INVOICE_COLUMNS, SUBSCRIBER_COLUMNS, SUBSCRIBER_PLAN_COLUMNS,
                              TARIFF_COLUMNS)
from randflow.session import require_new_folder
from randflow.sources.storage import with_call_month
from randflow.sources.tables import TableSet

USAGE = "call_detail_record"
SNAPSHOT_COLUMNS = {"subscriber": SUBSCRIBER_COLUMNS, "tariff_plan": TARIFF_COLUMNS,
                    "subscriber_plan": SUBSCRIBER_PLAN_COLUMNS, "invoice": INVOICE_COLUMNS}


class Store:
    """The published state of the tables under ``root``, on top of the tables it started from."""

    def __init__(self, spark: SparkSession, root: str, start: TableSet):
        self.spark, self.root, self.start = spark, root.rstrip("/"), start
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.version, self.state = 0, {"replaced": {}, "grown": {}, "last_ids": {}, "steps": []}
        folder = self._path(f"{self.root}/versions")
        if self._fs.exists(folder):
            found = [f.getPath().getName() for f in self._fs.listStatus(folder)]
            self.version = max((int(n.removesuffix(".json")) for n in found if n.endswith(".json")), default=0)
        if self.version:
            stream = self._fs.open(self._path(self._version_file(self.version)))
            self.state = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:09d}.json"

    def done(self, step: str) -> bool:
        return step in self.state["steps"]

    def new_run(self, step: str) -> str:
        """A new folder for the outputs of one attempt at a step."""
        attempt = 1
        while self._fs.exists(self._path(f"{self.root}/runs/{step}-{attempt}")):
            attempt += 1
        return require_new_folder(self.spark, f"{self.root}/runs/{step}-{attempt}")

    def usage_folder(self, run: str) -> str:
        """Where a run writes its new usage: all runs' usage is one partitioned table."""
        return f"{self.root}/{USAGE}/run={run.rsplit('/', 1)[-1]}"

    def tables(self) -> TableSet:
        """All tables as published."""
        read = self.spark.read
        found = {name: read.parquet(*parts) for name, parts in self.state["replaced"].items()}
        found = {name: df.select(*SNAPSHOT_COLUMNS.get(name, df.columns)) for name, df in found.items()}
        for name, parts in self.state["grown"].items():
            if name == USAGE:
                new = self.spark.read.option("basePath", f"{self.root}/{USAGE}").parquet(*parts).select(*CDR_COLUMNS, "call_month")
                first = self.start.table(name)
                first = first if "call_month" in first.columns else with_call_month(first)
                found[name] = first.select(*new.columns).unionByName(new)
            else:
                new = read.parquet(*parts)
                found[name] = self.start.table(name).unionByName(new) if self.start.holds(name) else new
        return self.start.with_tables(**found).with_last_ids(**self.state["last_ids"])

    def publish(self, step: str, replaced: dict[str, list[str]], grown: dict[str, str],
                last_ids: dict[str, int] | None = None) -> None:
        """Make a finished step's folders part of the store.

        Fails if another job has published since this store was opened, as this
        step then did not see that job's rows.
        """
        state = {
            "replaced": self.state["replaced"] | replaced,
            "grown": self.state["grown"] | {name: [*self.state["grown"].get(name, []), part] for name, part in grown.items()},
            "last_ids": self.state["last_ids"] | (last_ids or {}), "steps": [*self.state["steps"], step]}
        target = self._path(self._version_file(self.version + 1))
        draft = self._path(f"{self.root}/versions/.draft-{self.version + 1}-{step}")
        out = self._fs.create(draft, True)
        out.write(bytearray(json.dumps(state, indent=1), "utf-8"))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another job published version {self.version + 1} of {self.root}")
        self.version, self.state = self.version + 1, state


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
