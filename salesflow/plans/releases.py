"""Warehouse tables published together as numbered releases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sinks.store import TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder

RELEASE_TIMES = (dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc))


def publish_release(store: TableStore, number: int, replaced: dict[str, DataFrame], added: dict[str, DataFrame]) -> None:
    """Make release ``number`` current: ``replaced`` tables as given, ``added`` ones as new rows after those of the release before.

    Readers see the whole release or the one before it.  Publishing a number again replaces that release.
    """
    now, released = store.manifest(), store.labelled()
    before = store.manifest(released[str(number - 1)])["tables"] if number > 1 else {}
    tables = {name: store.write(rows) for name, rows in replaced.items()}
    for name, rows in added.items():
        entry = store.write(rows)
        folder, = entry["parts"].values()
        tables[name] = {**entry, "parts": {**(before[name]["parts"] if before else {}), str(number): folder}}
    store.commit(tables, str(number), after=now)


def warehouse_releases(spark: SparkSession, base: str, times: Sequence[dt.datetime] = RELEASE_TIMES, out: str | None = None) -> DataFrame:
    """Publish buyers, products and the order lines landed before each of ``times``, then everything; then go back by one release.

    Returns each release's tables with their row counts, read back from storage, and which release readers get.
    """
    store = TableStore(spark, out or run_folder(spark, "warehouse_releases"))
    purchases, start = read_table(spark, base, "purchases"), F.lit(True)
    for number, end in enumerate([*times, None], 1):
        landed = F.col("ingested_at") < F.lit(end) if end else F.lit(True)
        publish_release(store, number, {name: read_table(spark, base, name) for name in ("buyers", "products")},
                        {"purchases": purchases.where(start & landed)})
        start = ~landed
    released = store.labelled()
    if times:
        store.restore(released[str(len(times))])
    current = store.manifest()["label"]
    counts = [store.read(table, version).agg(F.count("*").alias("row_count")).select(
        F.lit(int(label)).alias("release"), F.lit(table).alias("table_name"), "row_count", F.lit(label == current).alias("is_current"))
        for label, version in released.items() for table in ("buyers", "products", "purchases")]
    return reduce(DataFrame.unionAll, counts)


WAREHOUSE_RELEASES_SQL = """
WITH r AS (SELECT * FROM (VALUES (1, TIMESTAMPTZ '2024-07-01 00:00:00+00', false), (2, TIMESTAMPTZ '2024-10-01 00:00:00+00', true),
                                 (3, TIMESTAMPTZ '9999-01-01 00:00:00+00', false)) t(release, until, is_current))
SELECT release, 'buyers' AS table_name, (SELECT COUNT(*) FROM buyers) AS row_count, is_current FROM r
UNION ALL SELECT release, 'products', (SELECT COUNT(*) FROM products), is_current FROM r
UNION ALL SELECT release, 'purchases', (SELECT COUNT(*) FROM purchases WHERE ingested_at < until), is_current FROM r
"""
