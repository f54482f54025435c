"""Whole-table jobs: rebuild the reporting tables, run the report pack, refresh the dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import kpis, reports
from casework.session import table_path
from casework.sources import csv_io, store
from casework.sources.tables import REPORTING_TABLES, SPECS, load, scan_table

ORG_EXPORT_COLUMNS = ["month_start", "unique_clients_served", "total_service_contacts", "total_hours"]
PROGRAM_EXPORT_COLUMNS = ["program_name", "month_start", "unique_clients_served", "total_contacts",
                          "total_minutes"]


# Independent writes submitted at once; Spark schedules their tasks side by side.
CONCURRENT_WRITES = 4

T = TypeVar("T")


def _run_together(jobs: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions from a few threads; results in the order of ``jobs``."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def rebuild_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the reporting tables at ``target`` under their declared schemas.

    Each table replaces whatever was at its location.  Tables with a date column
    that reports filter by month (sessions and assessments) are partitioned by that
    month, so month filters prune files.  A target overlapping a source table is
    refused, because overwriting a folder that is being read destroys it.  Tables
    that others refer to are written first, each group concurrently.
    """
    store.refuse_overlap(target, [table_path(source, n) for n in REPORTING_TABLES])

    def rewrite(name: str) -> Callable[[], tuple[str, int]]:
        def run() -> tuple[str, int]:
            spec = SPECS[name]
            df = load(spark, source, name)
            part = None
            if spec.month_column:
                df = (df.repartitionByRange(spec.month_column)  # neighbouring dates share a task, so months have few files
                      .withColumn("month", F.date_format(spec.month_column, "yyyy-MM")))
                part = ["month"]
            out = f"{target}/{name}"
            df.write.mode("overwrite").partitionBy(*(part or [])).parquet(out)
            return name, spark.read.schema(spec.schema).parquet(out).count()
        return run

    children = [n for n in REPORTING_TABLES if SPECS[n].foreign_keys]
    parents = [n for n in REPORTING_TABLES if n not in children]
    counts = _run_together([rewrite(n) for n in parents]) + _run_together([rewrite(n) for n in children])
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_rebuilt(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table written by :func:`rebuild_tables`, without its partition column."""
    spec = SPECS[name]
    return scan_table(spark, f"{target}/{name}", spec).select(*spec.columns)


def report_pack(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run the ten reports over the reporting tables and write each, in its row order."""
    tables = {n: load(spark, source, n) for n in REPORTING_TABLES}

    def write(name: str, df: DataFrame) -> Callable[[], tuple[str, int]]:
        def run() -> tuple[str, int]:
            out = f"{target}/{name}"
            # The sort is a range partitioning, so part files follow the report's order.
            df.write.mode("overwrite").parquet(out)
            return name, spark.read.parquet(out).count()
        return run

    rows = _run_together([write(n, df) for n, df in reports.run_reports(tables).items()])
    return spark.createDataFrame(rows, "report string, row_count bigint")


def dashboard_refresh(spark: SparkSession, source: str, target: str,
                      month: dt.date | None = None, program: str | None = None) -> DataFrame:
    """Build and write every table behind the KPI dashboard; return the headline row.

    The capped organisation and program KPIs are computed once, written, and the
    trend, roll-up, filter options, exports and headline are derived from what was
    written, so every output agrees with the same snapshot.
    """
    contacts, programs = load(spark, source, "service_contacts"), load(spark, source, "programs")

    def save(df: DataFrame, name: str) -> Callable[[], None]:
        return lambda: df.write.mode("overwrite").parquet(f"{target}/{name}")

    _run_together([save(kpis.org_monthly(contacts), "org_monthly"),
                   save(kpis.program_monthly(contacts, programs), "program_monthly")])
    org = spark.read.parquet(f"{target}/org_monthly")
    prog = spark.read.parquet(f"{target}/program_monthly")
    _run_together([save(kpis.org_trend(org), "org_trend"),
                   save(kpis.program_contact_rollup(prog), "program_contact_rollup"),
                   save(kpis.filter_options(org, prog), "filter_options"),
                   save(kpis.headline_kpis(org, prog), "headline_kpis"),
                   lambda: export_org(org, f"{target}/org_export.csv"),
                   lambda: export_program(kpis.filter_kpis(prog, month, program, None),
                                          f"{target}/program_export.csv")])
    return spark.read.parquet(f"{target}/headline_kpis")


def export_org(org_kpi: DataFrame, path: str) -> None:
    """The organisation KPI export: dashboard columns, hours with two decimals, newest month first."""
    csv_io.export_csv(org_kpi.orderBy(F.desc("month_start")), path, ORG_EXPORT_COLUMNS,
                      {"total_hours": "%.2f"})


def export_program(program_rows: DataFrame, path: str) -> None:
    """The program KPI export in the dashboard's column layout and row order."""
    csv_io.export_csv(program_rows, path, PROGRAM_EXPORT_COLUMNS)
