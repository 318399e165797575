"""Keyed tables that grow by batches without being rewritten.

Each batch adds a run: a folder with its own rows, one per key.  Readers merge the runs.  When enough runs of about the same
size have gathered, they become one, so a table has few runs and each row is rewritten a number of times that grows with the
logarithm of the table.  A batch thus costs what it holds, not what came before, wherever its keys lie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesflow.sinks.store import TableStore

#: Runs of one size class that are merged, and the ratio between size classes.
FANOUT = 8


class MergedRuns:
    """Table ``name`` of a store, in runs.

    ``merge`` reduces rows to one per key.  It must give the same whatever the order and grouping in which rows are merged, and
    however often; a batch that is added again after a failure then changes nothing.  Each batch makes a version of the
    store, and earlier versions stay readable.
    """

    def __init__(self, store: TableStore, name: str, merge: Callable[[DataFrame], DataFrame]):
        self.store, self.name, self.merge = store, name, merge

    def exists(self) -> bool:
        return self.name in self.store.manifest()["tables"]

    def read(self, version: int | None = None) -> DataFrame:
        """The merged rows, one per key."""
        return self.merge(self.store.read(self.name, version))

    def _written(self, rows: DataFrame) -> tuple[dict, int, str]:
        """The entry of a new run of ``rows``, its size class and its folder."""
        entry = self.store.write(self.merge(rows))
        (folder,) = entry["parts"].values()
        n, size = self.store.spark.read.schema(rows.schema).parquet(f"{self.store.root}/{folder}").count(), 0
        while n >= FANOUT ** (size + 1):
            size += 1
        return entry, size, folder

    def add(self, rows: DataFrame) -> int:
        """Merge a batch into the table; returns the new version."""
        before = self.store.manifest()
        runs = defaultdict(list)
        for part, folder in before["tables"].get(self.name, {"parts": {}})["parts"].items():
            runs[int(part.split("-", 1)[0])].append(folder)
        entry, size, folder = self._written(rows)
        runs[size].append(folder)
        while len(runs[size]) >= FANOUT:
            paths = [f"{self.store.root}/{run}" for run in runs.pop(size)]
            entry, size, folder = self._written(self.store.spark.read.schema(rows.schema).parquet(*paths))
            runs[size].append(folder)
        parts = {f"{size}-{run.split('/')[-1]}": run for size, own in runs.items() for run in own}
        return self.store.commit({self.name: {**entry, "parts": parts}}, after=before)
