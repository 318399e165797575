"""Batch ETL and export jobs: file formats, layouts, databases and run audits.

Every job returns what it wrote, read back, so the caller can check the copy
rather than the frame that produced it.  Exports go to a ``TableStore``: in the
folder ``out`` that the caller names, else in a fresh one.  Running a job again
with the same ``out`` replaces its tables in one step, and readers of the store
see one copy; a run that is killed leaves the earlier one in use.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from salesflow import schemas
from salesflow.functions.dates import parse_ymd
from salesflow.operators import aggregates
from salesflow.plans.till_reports import enriched_receipts, staff_age_flags_frame
from salesflow.sinks import files, jdbc
from salesflow.sinks.store import WHOLE, TableStore
from salesflow.sources.tables import read_table
from salesflow.workspace import run_folder, shared_root

DEFAULT_DB = "salesflow"
NEW = "errorifexists"  # the store gives every write a folder of its own
# Upper bound on rows per written file for the layout jobs, so a large range or month is split
# into several files (each still sorted and contiguous).
MAX_RECORDS_PER_FILE = 5_000_000

AUDIT_SCHEMA = StructType([
    StructField("step", StringType()), StructField("status", StringType()),
    StructField("row_count", LongType()), StructField("error", StringType())])


class StepFailed(RuntimeError):
    """A step of an audited run failed; the audit rows were recorded first."""


def export_store(spark: SparkSession, job: str, out: str | None) -> TableStore:
    return TableStore(spark, out or run_folder(spark, job))


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def city_sales_run(spark: SparkSession, base: str, out: str | None = None, db_url: str | None = None,
                   audit_path: str | None = None, fail_step: str | None = None) -> tuple[DataFrame, list[tuple]]:
    """Run the till sales ETL and return (city summary, audit rows).

    Steps: read the till lines (count), add line totals, write the enriched
    detail as Parquet (rows counted while writing), publish detail and city
    summary to the database in one transaction (count read back).  Each
    step's status, row count and error are appended, with a run id and start
    time, to the persistent audit table; a failed step stops the run and
    raises ``StepFailed`` after its audit row is recorded.
    """
    store = export_store(spark, "city_sales_etl", out)
    db_url = db_url or jdbc.derby_url(DEFAULT_DB)
    audit_path = audit_path or f"{shared_root(spark)}/audit/etl_runs"
    run_id, started = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    audit: list[tuple] = []
    state: dict[str, DataFrame] = {}

    def read_step():
        state["raw"] = read_table(spark, base, "receipts")
        state["read_rows"] = state["raw"].count()
        return state["read_rows"]

    def transform_step():
        # Adding a column keeps every row, so the step's row count is the read count.
        state["detail"] = aggregates.with_line_total(state["raw"])
        state["summary"] = aggregates.city_totals(state["detail"])
        return state["read_rows"]

    def write_step():
        counted, obs = _counted(state["detail"], "detail_rows")
        store.replace("sales_detail", counted)
        return obs.get["rows"]

    def load_step():
        detail = store.read("sales_detail")
        jdbc.publish_tables(spark, db_url, {"sales": detail, "city_sales": state["summary"]},
                            fail_on="city_sales" if fail_step == "load_db" else None)
        return jdbc.read_table(spark, db_url, "sales").count()

    try:
        for step, fn in (("read", read_step), ("transform", transform_step),
                         ("write_parquet", write_step), ("load_db", load_step)):
            try:
                if fail_step == step and step != "load_db":
                    raise RuntimeError(f"injected failure in {step}")
                audit.append((step, "ok", int(fn()), None))
            except Exception as exc:
                audit.append((step, "failed", None, f"{type(exc).__name__}: {exc}"))
                raise StepFailed(f"step {step} failed") from exc
    finally:
        rows = [(run_id, started, i + 1, *a) for i, a in enumerate(audit)]
        schema = StructType([StructField("run_id", StringType()), StructField("started_at", TimestampType()),
                             StructField("step_no", LongType()), *AUDIT_SCHEMA.fields])
        spark.createDataFrame(rows, schema).write.mode("append").parquet(audit_path)
    summary = jdbc.read_table(spark, db_url, "city_sales")
    summary = summary.select(F.col("city").cast("string"), F.col("total_amount").cast("bigint"))
    return summary, audit


def city_sales_etl(spark: SparkSession, base: str) -> DataFrame:
    """Till sales ETL; returns the published city summary (city, total_amount)."""
    return city_sales_run(spark, base)[0]


def etl_run_audit(spark: SparkSession, base: str) -> DataFrame:
    """Run the till sales ETL and return the audit rows of that run, in step order."""
    _, audit = city_sales_run(spark, base)
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def city_revenue_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Compare city revenue from the detail lines with the published city summary."""
    summary = city_sales_etl(spark, base).withColumnRenamed("total_amount", "summary_total")
    detail = aggregates.city_totals(enriched_receipts(spark, base)).withColumnRenamed("total_amount", "detail_total")
    j = detail.join(summary, "city", "full")
    return j.select("city", "detail_total", "summary_total",
                    F.coalesce(F.col("detail_total") == F.col("summary_total"), F.lit(False)).alias("matches"))


def enriched_sales_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Till lines with line totals, exported as Parquet, JSON lines and CSV in one step; returns the rows."""
    store = export_store(spark, "enriched_sales_export", out)
    parquet = store.write(enriched_receipts(spark, base))
    copy = spark.read.parquet(f"{store.root}/{parquet['parts'][WHOLE]}")
    store.commit({"sales": parquet, "sales_json": store.write(copy, "json", writer=partial(files.write_json_lines, mode=NEW)),
                  "sales_csv": store.write(copy, "csv", writer=partial(files.write_csv, mode=NEW))})
    return store.read("sales")


ENRICHED_SCHEMA = StructType([*schemas.RECEIPTS.fields, StructField("total_amount", LongType())])


def land_star_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land buyers, products and purchases as exactly one CSV file (with header) per table.

    A single output file per table means a single writing task; all reading
    and conversion before it stays parallel (``repartition(1)`` adds an
    exchange, so upstream stages keep their partitions).
    """
    out = run_folder(spark, "land_star_csv", out)
    parts = []
    for name, schema in (("buyers", schemas.BUYERS), ("products", schemas.PRODUCTS),
                         ("purchases", schemas.PURCHASES)):
        files.write_csv(read_table(spark, base, name).repartition(1), f"{out}/{name}")
        back = files.csv_records(spark, f"{out}/{name}", schema)
        parts.append(back.select(F.col("_metadata.file_path").alias("f"))
                     .agg(F.count_distinct("f").cast("int").alias("file_count"),
                          F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "file_count", "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def staff_age_flags(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Staff with an age, flagged when older than 30, written as Parquet and read back."""
    return export_store(spark, "staff_age_flags", out).replace("staff", staff_age_flags_frame(read_table(spark, base, "staff")))


def csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Customers written as lossless CSV and read back with their declared schema."""
    store = export_store(spark, "csv_roundtrip", out)
    store.replace("buyers", read_table(spark, base, "buyers"), fmt="csv", writer=partial(files.write_csv, mode=NEW))
    return files.read_csv(spark, store.paths("buyers")[0], schemas.BUYERS)


def parquet_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Order lines written as Parquet (replacing earlier output) and read back."""
    return export_store(spark, "parquet_roundtrip", out).replace("purchases", read_table(spark, base, "purchases"))


def orc_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Staff written as ORC and read back."""
    return export_store(spark, "orc_roundtrip", out).replace("staff", read_table(spark, base, "staff"), fmt="orc")


def json_lines_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Till lines written as JSON lines and read back with their declared schema."""
    store = export_store(spark, "json_lines_roundtrip", out)
    store.replace("receipts", read_table(spark, base, "receipts"), fmt="json", writer=partial(files.write_json_lines, mode=NEW))
    return files.read_json_lines(spark, store.paths("receipts")[0], schemas.RECEIPTS)


def json_array_export(spark: SparkSession, base: str, max_records: int = 10_000, out: str | None = None) -> DataFrame:
    """Customers exported as files that are each one JSON array of at most ``max_records`` records."""
    store = export_store(spark, "json_array_export", out)
    store.replace("buyers", read_table(spark, base, "buyers"), fmt="json",
                  writer=lambda rows, folder: files.write_json_arrays(rows, folder, max_records, NEW))
    return read_json_arrays(spark, store.paths("buyers")[0], schemas.BUYERS)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files holding JSON arrays of records, one array per file."""
    return spark.read.schema(schema).options(**files.JSON_OPTIONS).option("multiLine", "true").json(path)


def compacted_write(spark: SparkSession, base: str, k: int = 1, out: str | None = None) -> DataFrame:
    """Write till lines as exactly ``k`` CSV files (fewer only with fewer rows); rows per file."""
    out = run_folder(spark, "compacted_write", out)
    files.write_csv(read_table(spark, base, "receipts").repartition(k), out)
    return files.file_row_counts(spark, files.csv_records(spark, out, schemas.RECEIPTS))


def order_month(order_date) -> F.Column:
    return F.date_format(parse_ymd(order_date), "yyyy-MM")


def partitioned_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Order lines written in one folder per order month; row count per partition read back."""
    p = read_table(spark, base, "purchases").withColumn("order_month", order_month("order_date"))
    # Range partitioning on (month, landing time) keeps each task to one or two month folders while a
    # large month is still written by many tasks.
    back = export_store(spark, "partitioned_write", out).replace(
        "purchases", p.repartitionByRange("order_month", "ingested_at"), partition_by=["order_month"],
        options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)})
    return back.groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count"))


def clustered_write(spark: SparkSession, base: str, file_count: int | None = None, out: str | None = None) -> DataFrame:
    """Order lines in Parquet files of contiguous, sorted landing-time ranges, as many as the data's size asks for unless given."""
    store = export_store(spark, "clustered_write", out)
    p = read_table(spark, base, "purchases")
    ranges = p.repartitionByRange(file_count, "ingested_at") if file_count else p.repartitionByRange("ingested_at")
    store.replace("purchases", ranges.sortWithinPartitions("ingested_at"))
    return (spark.read.schema(p.schema).parquet(*store.paths("purchases")).groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("min_ingested_at"),
                 F.max("ingested_at").alias("max_ingested_at")))


def point_lookup_layout(spark: SparkSession, base: str, order_ids: list[int] | None = None,
                        out: str | None = None) -> DataFrame:
    """Write order lines sorted by order id with Bloom filters, then look up ``order_ids``.

    Without a list, the smallest and largest order id are looked up together
    with an id that does not exist.
    """
    p = read_table(spark, base, "purchases")
    written = export_store(spark, "point_lookup_layout", out).replace(
        "purchases", p.repartitionByRange("order_id").sortWithinPartitions("order_id"),
        options={"parquet.bloom.filter.enabled#order_id": "true", "parquet.bloom.filter.expected.ndv#order_id": "1000000",
                 "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)})
    if order_ids is None:
        lo, hi = p.agg(F.min("order_id"), F.max("order_id")).first()
        order_ids = [lo, hi, -1]
    return written.where(F.col("order_id").isin(list(order_ids)))


SAVE_MODES = ("overwrite", "append", "ignore", "error", "overwrite_self")


def save_mode_guard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What each save mode does to a folder already holding the products table."""
    out = run_folder(spark, "save_mode_guard", out)
    products = read_table(spark, base, "products")
    rows = []
    for mode in SAVE_MODES:
        folder = f"{out}/{mode}"
        products.write.mode("overwrite").parquet(folder)
        try:
            if mode == "overwrite_self":
                files.write(spark.read.parquet(folder), folder, "parquet", "overwrite")
            else:
                files.write(products, folder, "parquet", "errorifexists" if mode == "error" else mode)
            ok = True
        except Exception:
            ok = False
        rows.append((mode, ok, spark.read.parquet(folder).count()))
    return spark.createDataFrame(rows, "mode string, succeeded boolean, rows_after bigint")


def jdbc_replace_table(spark: SparkSession, base: str, db_url: str | None = None) -> DataFrame:
    """Replace the database table ``product`` (whatever it held) with the product table; read back."""
    db_url = db_url or jdbc.derby_url(DEFAULT_DB)
    old = spark.createDataFrame([(1, "old row")], "legacy_id int, note string")
    jdbc.replace_table(old, db_url, "product")
    jdbc.replace_table(read_table(spark, base, "products"), db_url, "product")
    back = jdbc.read_table(spark, db_url, "product")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PRODUCTS.fields])


def atomic_publish(spark: SparkSession, base: str, db_url: str | None = None) -> DataFrame:
    """Publish till detail and city summary to the database together; row count per table."""
    db_url = db_url or jdbc.derby_url(DEFAULT_DB)
    detail = enriched_receipts(spark, base)
    jdbc.publish_tables(spark, db_url, {"sales": detail, "city_sales": aggregates.city_totals(detail)})
    parts = [jdbc.read_table(spark, db_url, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in ("sales", "city_sales")]
    return parts[0].unionByName(parts[1])


def read_jdbc_ranges(spark: SparkSession, base: str, lower: int | None = None, upper: int | None = None,
                     slices: int = 8, db_url: str | None = None) -> DataFrame:
    """Load order lines into a database table, then read it back in parallel order-id ranges."""
    db_url = db_url or jdbc.derby_url(DEFAULT_DB)
    p = read_table(spark, base, "purchases")
    jdbc.replace_table(p, db_url, "purchases_db")
    if lower is None or upper is None:
        lo, hi = p.agg(F.min("order_id"), F.max("order_id")).first()
        lower, upper = (lo if lower is None else lower), (hi if upper is None else upper)
    back = jdbc.read_ranges(spark, db_url, "purchases_db", "order_id", int(lower), int(upper), slices)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PURCHASES.fields])


CITY_REVENUE_RECONCILE_SQL = """
SELECT city, CAST(COALESCE(SUM(price * quantity), 0) AS BIGINT) AS detail_total,
       CAST(COALESCE(SUM(price * quantity), 0) AS BIGINT) AS summary_total, true AS matches
FROM receipts WHERE city IS NOT NULL GROUP BY city
"""

ETL_RUN_AUDIT_SQL = """
SELECT step, 'ok' AS status, (SELECT COUNT(*) FROM receipts) AS row_count, NULL::VARCHAR AS error
FROM (VALUES ('read'), ('transform'), ('write_parquet'), ('load_db')) s(step)
"""

ATOMIC_PUBLISH_SQL = """
SELECT 'sales' AS table_name, COUNT(*) AS row_count FROM receipts
UNION ALL SELECT 'city_sales', COUNT(DISTINCT city) FROM receipts
"""

LAND_STAR_CSV_SQL = """
SELECT 'buyers' AS table_name, 1 AS file_count, COUNT(*) AS row_count FROM buyers
UNION ALL SELECT 'products', 1, COUNT(*) FROM products
UNION ALL SELECT 'purchases', 1, COUNT(*) FROM purchases
"""

SAVE_MODE_GUARD_SQL = """
SELECT m.mode, m.succeeded, m.factor * (SELECT COUNT(*) FROM products) AS rows_after
FROM (VALUES ('overwrite', true, 1), ('append', true, 2), ('ignore', true, 1), ('error', false, 1),
             ('overwrite_self', false, 1)) m(mode, succeeded, factor)
"""

POINT_LOOKUP_LAYOUT_SQL = """
SELECT * FROM purchases
WHERE order_id IN ((SELECT MIN(order_id) FROM purchases), (SELECT MAX(order_id) FROM purchases), -1)
"""

PARTITIONED_WRITE_SQL = """
SELECT strftime(CASE WHEN regexp_matches(trim(order_date, ' \t\n\r'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                     THEN CAST(try_strptime(trim(order_date, ' \t\n\r'), '%Y-%m-%d') AS DATE) END, '%Y-%m') AS order_month,
       COUNT(*) AS row_count
FROM purchases GROUP BY 1
"""
