"""Monthly KPIs, caseloads and the dashboard's derived tables.

Organisation and program KPIs group contacts by the first day of their month.
Distinct clients are counted exactly: Spark plans ``count_distinct`` as a
(month, client) de-duplication followed by a partial count, so a month or a
program holding a large share of all contacts is spread over many tasks before
anything reaches one key.  The dashboard tables (filters, roll-up, trend,
headline, filter options) work on the capped KPI rows, as the dashboard does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.numbers import minutes_to_hours_2dp
from casework.functions.text import ci_ai, clean_text
from casework.functions.times import utc_date

ORG_MONTHS = 24
PROGRAM_ROWS = 500
SCREEN_ROWS = 60


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _since(contacts: DataFrame, newest: DataFrame, limit: int | None) -> DataFrame:
    """``contacts`` from the first month on that the ``limit`` newest rows need.

    ``newest`` has a ``month_start`` column and the order of the result.  Finding the
    months reads few columns and counts no clients; the date filter then lets Parquet
    skip older contacts.
    """
    if not limit:
        return contacts
    needed = newest.limit(limit).agg(F.count(F.lit(1)), F.count("month_start"), F.min("month_start")).first()
    if needed[0] < limit or needed[1] < limit:
        return contacts
    return contacts.where(F.col("service_date") >= F.lit(needed[2]))


def org_monthly(contacts: DataFrame, limit: int | None = ORG_MONTHS) -> DataFrame:
    """Clients served, contacts and hours per month, newest first; the latest ``limit`` months."""
    months = contacts.select(month_start("service_date").alias("month_start")).distinct()
    contacts = _since(contacts, months.orderBy(F.desc("month_start")), limit)
    kpi = (contacts.groupBy(month_start("service_date").alias("month_start"))
           .agg(F.count_distinct("client_id").alias("unique_clients_served"),
                F.count(F.lit(1)).alias("total_service_contacts"),
                F.sum("duration_minutes").alias("_minutes"))
           .select("month_start", "unique_clients_served", "total_service_contacts",
                   minutes_to_hours_2dp(F.col("_minutes")).alias("total_hours"))
           .orderBy(F.desc("month_start")))
    return kpi.limit(limit) if limit else kpi


def _program_order() -> list[Column]:
    return [F.desc("month_start"), ci_ai(F.col("program_name")).asc_nulls_first(),
            F.asc("program_id")]


def program_monthly(contacts: DataFrame, programs: DataFrame,
                    limit: int | None = PROGRAM_ROWS) -> DataFrame:
    """Clients, contacts and minutes per (program, month), newest first; the first ``limit`` rows.

    Contacts are aggregated before the join to the program list, and the inner join
    drops contacts whose program is unknown.
    """
    if limit:
        months = contacts.select("program_id", month_start("service_date").alias("month_start")).distinct()
        known = months.join(programs.select("program_id"), "program_id")
        contacts = _since(contacts, known.orderBy(F.desc("month_start")), limit)
    per_month = (contacts.groupBy("program_id", month_start("service_date").alias("month_start"))
                 .agg(F.count_distinct("client_id").alias("unique_clients_served"),
                      F.count(F.lit(1)).alias("total_contacts"),
                      F.sum("duration_minutes").cast("long").alias("total_minutes")))
    kpi = (per_month.join(programs.select("program_id", "program_name"), "program_id")
           .select("program_id", "program_name", "month_start", "unique_clients_served",
                   "total_contacts", "total_minutes")
           .orderBy(*_program_order()))
    return kpi.limit(limit) if limit else kpi


def _active_client_contacts(contacts: DataFrame, clients: DataFrame) -> DataFrame:
    active = clients.where(F.col("is_active")).select("client_id")
    return (contacts.where(F.col("staff_id").isNotNull())
            .select("staff_id", "client_id").join(active, "client_id", "left_semi"))


def staff_caseload(contacts: DataFrame, staff: DataFrame, clients: DataFrame,
                   as_of: dt.date | None = None, days: int | None = None) -> DataFrame:
    """Distinct active clients per active staff member, zero included.

    With ``as_of`` and ``days`` only contacts dated in ``(as_of - days, as_of]`` count.
    """
    if (as_of is None) != (days is None):
        raise ValueError("as_of and days go together")
    if as_of is not None:
        if days <= 0:
            raise ValueError("days must be positive")
        start = as_of - dt.timedelta(days=days)
        contacts = contacts.where((F.col("service_date") > F.lit(start))
                                  & (F.col("service_date") <= F.lit(as_of)))
    loads = (_active_client_contacts(contacts, clients)
             .groupBy("staff_id").agg(F.count_distinct("client_id").alias("n")))
    return (staff.where(F.col("is_active")).select("staff_id", "full_name")
            .join(loads, "staff_id", "left")
            .select("staff_id", "full_name",
                    F.coalesce("n", F.lit(0)).cast("long").alias("active_caseload"))
            .orderBy(F.desc("active_caseload"), ci_ai(F.col("full_name")).asc_nulls_first(),
                     "staff_id"))


def filter_kpis(program_kpi: DataFrame, month: dt.date | None = None, program: str | None = None,
                limit: int | None = None) -> DataFrame:
    """The program table narrowed to an optional month and exact program name, optionally capped."""
    out = program_kpi
    if month is not None:
        out = out.where(F.col("month_start") == F.lit(month))
    if program is not None:
        out = out.where(F.col("program_name") == F.lit(program))
    out = out.orderBy(*_program_order())
    return out.limit(limit) if limit else out


def program_contact_rollup(program_kpi: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Contacts per program name; NULL and empty names form one ``Unknown`` group."""
    rows = program_kpi if month is None else program_kpi.where(F.col("month_start") == F.lit(month))
    name = F.coalesce(F.when(F.col("program_name") != F.lit(""), F.col("program_name")),
                      F.lit("Unknown"))
    return (rows.groupBy(name.alias("program_name"))
            .agg(F.coalesce(F.sum("total_contacts"), F.lit(0)).cast("long").alias("total_contacts"))
            .orderBy("program_name"))


def org_trend(org_kpi: DataFrame) -> DataFrame:
    """Monthly contacts and hours for the trend chart, oldest first, NULL measures as 0."""
    contacts_col = "total_service_contacts" if "total_service_contacts" in org_kpi.columns \
        else "total_contacts"
    return (org_kpi.select("month_start",
                           F.coalesce(F.col(contacts_col), F.lit(0)).cast("long").alias("contacts"),
                           F.coalesce(F.col("total_hours"), F.lit(0.0)).cast("double").alias("hours"))
            .orderBy("month_start"))


def headline_kpis(org_kpi: DataFrame, program_kpi: DataFrame) -> DataFrame:
    """One row: the latest month's measures and the number of program names with data.

    Both inputs are folded into a single global aggregate, which always yields
    exactly one row, also when there is no data at all.
    """
    org = org_kpi.select(F.lit(True).alias("_org"), "month_start", "unique_clients_served",
                         "total_service_contacts", "total_hours")
    prog = program_kpi.select(F.lit(False).alias("_org"), "program_name")
    both = org.unionByName(prog, allowMissingColumns=True)
    latest = F.max_by(F.struct("month_start", "unique_clients_served", "total_service_contacts",
                               "total_hours"),
                      F.when(F.col("_org"), F.col("month_start")))
    named = F.when(~F.col("_org") & (F.col("program_name") != F.lit("")), F.col("program_name"))
    return (both.agg(latest.alias("l"), F.count_distinct(named).alias("active_programs"))
            .select(F.col("l.month_start").alias("latest_month"),
                    F.col("l.unique_clients_served").alias("unique_clients_served"),
                    F.col("l.total_service_contacts").alias("total_service_contacts"),
                    F.col("l.total_hours").alias("total_hours"),
                    F.col("active_programs").cast("long").alias("active_programs")))


def filter_options(org_kpi: DataFrame, program_kpi: DataFrame) -> DataFrame:
    """Values of the month filter (newest first) and program filter (binary order), numbered.

    The inputs are the dashboard's capped KPI tables (at most 24 months and 500
    program rows), so numbering them with an unpartitioned window stays small.
    """
    from pyspark.sql import Window
    months = (org_kpi.where(F.col("month_start").isNotNull())
              .select(F.col("month_start")).distinct()
              .select(F.lit("month").alias("dimension"),
                      F.date_format("month_start", "yyyy-MM-dd").alias("value"),
                      F.row_number().over(Window.orderBy(F.desc("month_start"))).cast("int")
                      .alias("position")))
    names = (program_kpi.where(F.col("program_name").isNotNull() & (F.col("program_name") != ""))
             .select("program_name").distinct()
             .select(F.lit("program").alias("dimension"), F.col("program_name").alias("value"),
                     F.row_number().over(Window.orderBy("program_name")).cast("int")
                     .alias("position")))
    return months.unionByName(names)


def approx_program_monthly_clients(contacts: DataFrame, programs: DataFrame,
                                   lg_config_k: int = 14) -> DataFrame:
    """Program-month KPIs with a HyperLogLog estimate of distinct clients.

    Contacts, minutes and the grouping are exact; only the client count is
    estimated, clamped to [1, contacts].  The sketch (Apache DataSketches HLL,
    ``2 ** lg_config_k`` buckets, about 0.8% relative error at 14) is built per
    task and merged per group; groups with few clients stay in the sketch's
    compact list form, which counts them exactly and keeps the shuffle small.
    No (program, month, client) triple is ever de-duplicated across the cluster.
    """
    sketch = F.hll_sketch_agg("client_id", lg_config_k)
    per_month = (contacts.groupBy("program_id", month_start("service_date").alias("month_start"))
                 .agg(F.hll_sketch_estimate(sketch).alias("_approx"),
                      F.count(F.lit(1)).alias("total_contacts"),
                      F.sum("duration_minutes").cast("long").alias("total_minutes")))
    return (per_month.join(programs.select("program_id", "program_name"), "program_id")
            .select("program_id", "program_name", "month_start",
                    F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("total_contacts"))
                    .cast("long").alias("approx_clients_served"),
                    "total_contacts", "total_minutes")
            .orderBy(*_program_order()))


def refresh_program_monthly(stored: DataFrame, contacts: DataFrame, new_contacts: DataFrame,
                            programs: DataFrame) -> DataFrame:
    """Upsert the program-month rows touched by ``new_contacts`` into a stored program KPI table.

    Touched (program, month) rows are recomputed over old and new contacts
    together, so a client already counted in that month is not counted again;
    every other stored row is kept as it was.  Only old contacts dated within the
    new contacts' months can matter, so that date range (one row read on the
    driver) is filtered in the scan, where Parquet statistics skip older files.
    """
    keys = ["program_id", "month_start"]
    touched = new_contacts.select("program_id", month_start("service_date").alias("month_start")).distinct()
    span = new_contacts.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi")).first()
    if span["lo"] is not None:
        first_day = span["lo"].replace(day=1)
        last_day = (span["hi"].replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        contacts = contacts.where(F.col("service_date").between(F.lit(first_day), F.lit(last_day)))
    both = contacts.select(*new_contacts.columns).unionByName(new_contacts)
    relevant = (both.withColumn("month_start", month_start("service_date"))
                .join(touched, keys, "left_semi").drop("month_start"))
    recomputed = program_monthly(relevant, programs, limit=None)
    kept = stored.join(touched, keys, "left_anti").select(*stored.columns)
    return kept.unionByName(recomputed.select(*stored.columns)).orderBy(*_program_order())


def mode_key(c: Column | str) -> Column:
    """A service mode with case, spaces and punctuation ignored (``face to face`` = ``FaceToFace``)."""
    key = F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^\p{L}\p{N}]", ""))
    return F.coalesce(F.when(key != F.lit(""), key), F.lit("unknown"))


def service_mode_mix(contacts: DataFrame) -> DataFrame:
    """Contacts and minutes per month and delivery mode, spelling variants of one mode together."""
    return (contacts.groupBy(month_start("service_date").alias("month_start"),
                             mode_key("service_mode").alias("service_mode"))
            .agg(F.count(F.lit(1)).alias("total_contacts"),
                 F.sum("duration_minutes").cast("long").alias("total_minutes"))
            .orderBy(F.desc("month_start"), "service_mode"))


def yearly_unduplicated_clients(contacts: DataFrame, clients: DataFrame) -> DataFrame:
    """Clients served per year, each counted once, by program and over all programs (NULL).

    Each total is also broken down by gender and by housing status.  Contacts are reduced to
    one row per year, program and client before anything is expanded, so counting rows counts
    clients.
    """
    served = contacts.groupBy(F.year("service_date").alias("service_year"), "program_id", "client_id").agg(F.count(F.lit(1)).alias("n"))
    overall = (served.groupBy("service_year", "client_id").agg(F.sum("n").alias("n"))
               .withColumn("program_id", F.lit(None).cast("bigint")))
    fields = ["gender", "housing_status"]
    known = clients.select("client_id", *[F.lower(clean_text(f)).alias(f) for f in fields])
    groups = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))]
    groups += [F.struct(F.lit(f).alias("dimension"), F.coalesce(f, F.lit("unknown")).alias("value")) for f in fields]
    return (served.unionByName(overall).join(known, "client_id", "left")
            .select("service_year", "program_id", "n", F.explode(F.array(*groups)).alias("g"))
            .groupBy("service_year", "program_id", "g.dimension", "g.value")
            .agg(F.count(F.lit(1)).alias("unique_clients"), F.sum("n").alias("total_contacts"))
            .orderBy("service_year", F.asc_nulls_first("program_id"), "dimension", "value"))


def late_contact_report(contacts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Contacts per month of service, and how many of them were recorded in a later month or at an unknown time."""
    recorded = receipts.select("client_service_id", F.trunc(utc_date("recorded_at"), "month").alias("recorded_month"))
    return (contacts.select("client_service_id", month_start("service_date").alias("month_start"))
            .join(recorded, "client_service_id", "left").groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("total_contacts"), F.count_if(F.col("recorded_month") > F.col("month_start")).alias("late_contacts"),
                 F.count_if(F.col("recorded_month").isNull()).alias("unknown_contacts"))
            .orderBy("month_start"))


#: Buckets of a stored client sketch, as a power of two; about 0.8% error.
SKETCH_SIZE = 14


def program_client_sketches(contacts: DataFrame, programs: DataFrame) -> DataFrame:
    """A mergeable sketch (Apache DataSketches HLL) of the clients of each known program and month."""
    return (contacts.groupBy("program_id", month_start("service_date").alias("month_start"))
            .agg(F.hll_sketch_agg("client_id", SKETCH_SIZE).alias("client_sketch"))
            .join(programs.select("program_id"), "program_id", "left_semi"))


def merged_client_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sketches with those of new contacts merged in; no old contact is read."""
    keys = ["program_id", "month_start"]
    both = stored.select(*keys, F.col("client_sketch").alias("old")).join(new.select(*keys, F.col("client_sketch").alias("more")), keys, "full")
    return both.select(*keys, F.coalesce(F.hll_union("old", "more"), "old", "more").alias("client_sketch"))


def sketched_clients(sketches: DataFrame) -> DataFrame:
    """``sketches`` with the number of clients that each one estimates."""
    return sketches.withColumn("approx_clients_served", F.greatest(F.hll_sketch_estimate("client_sketch"), F.lit(1)).cast("bigint"))
