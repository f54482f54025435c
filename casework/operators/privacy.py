"""Tables without personal details: past clients made anonymous, and a release for researchers."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.text import trim_ws
from casework.operators import requests as rq
from casework.session import staged
from casework.sources.tables import GENDERS, HOUSING_STATUSES

#: Ages of the release, from and to.
AGE_BANDS = [(18, 24), (25, 44), (45, 64), (65, 90)]
#: Columns by which a person could be found, in the order in which they are withheld.
TRAITS = ["age_band", "gender", "housing_status"]
WITHHELD = "*"


def past_clients(tables: dict[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """(client_id, last_date) of inactive clients without any date from ``cutoff`` on."""
    clients = tables["client_profiles"].where("NOT is_active")
    sessions = tables["client_services"].join(tables["services"].select("service_id", "service_date"), "service_id")
    dated = [clients.select("client_id", F.col("enrollment_date").alias("day")),
             tables["service_contacts"].select("client_id", F.col("service_date").alias("day")),
             tables["outcomes"].select("client_id", F.col("assessment_date").alias("day")),
             sessions.select("client_id", F.col("service_date").alias("day"))]
    last = reduce(DataFrame.unionByName, dated).groupBy("client_id").agg(F.max("day").alias("last_date"))
    return (clients.select("client_id").join(last, "client_id", "left")
            .where(F.col("last_date").isNull() | (F.col("last_date") < F.lit(cutoff))))


def _cleared(rows: DataFrame, past: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``rows`` with the given columns replaced for past clients."""
    marked = rows.join(past.select("client_id", F.lit(True).alias("past")), "client_id", "left")
    return marked.select(*[F.when(F.col("past"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in rows.columns])


def anonymise_past_clients(tables: dict[str, DataFrame], cutoff: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove what identifies past clients from all tables and from the request log.

    Names become empty; the case-record key, date of birth, notes and the bodies of their
    edit requests become NULL.  Returns one row per past client with what was cleared, and
    the new tables, which have the same rows.
    """
    past = staged(past_clients(tables, cutoff), "past-clients")
    null, empty = F.lit(None), F.lit("")
    target = rq.edited_client("path")
    edits = F.when((F.col("method") == "PUT") & F.col("path").startswith(rq.CLIENTS + "/"), target)
    # Requests that edit no client get numbers of their own, so that they do not meet in one task.
    log = tables["api_requests"].withColumn("client_id", F.coalesce(edits, -1 - F.monotonically_increasing_id()))
    new = {"client_profiles": _cleared(tables["client_profiles"], past, {"first_name": empty, "last_name": empty, "external_client_key": null, "dob": null}),
           "outcomes": _cleared(tables["outcomes"], past, {"notes": null}),
           "service_contacts": _cleared(tables["service_contacts"], past, {"notes_ref": null}),
           "api_requests": _cleared(log, past, {"body": null}).drop("client_id")}
    notes = (tables["outcomes"].select("client_id", F.col("notes").alias("note"))
             .unionByName(tables["service_contacts"].select("client_id", F.col("notes_ref").alias("note"))).where("note IS NOT NULL")
             .groupBy("client_id").agg(F.count(F.lit(1)).alias("notes")))
    bodies = log.where("body IS NOT NULL").groupBy("client_id").agg(F.count_distinct("request_id").alias("requests"))
    none = F.lit(0).cast("bigint")
    report = (past.join(notes, "client_id", "left").join(bodies, "client_id", "left")
              .select("client_id", "last_date", F.coalesce("notes", none).alias("cleared_notes"), F.coalesce("requests", none).alias("cleared_requests")))
    return report, new


def _listed(column: str, values: list[str]) -> Column:
    """The listed value that a text names, whatever its case and padding; otherwise ``unknown``."""
    folded = F.lower(trim_ws(column))
    return F.coalesce(*[F.when(folded == value.lower(), F.lit(value)) for value in values], F.lit("unknown"))


def safe_groups(combinations: DataFrame, k: int) -> DataFrame:
    """What is released of each combination of traits with its number of clients ``n``.

    Combinations of fewer than ``k`` clients lose one trait after another until those that
    are then alike are enough; what is too rare without any trait is left out.
    """
    left, released = combinations.select(*[F.col(t).alias(f"own_{t}") for t in TRAITS], *TRAITS, "n"), []
    for trait in [*TRAITS, None]:
        alike = left.groupBy(*TRAITS).agg(F.sum("n").alias("alike"))
        left = left.join(alike, TRAITS)
        released.append(left.where(F.col("alike") >= k).drop("alike", "n"))
        left = left.where(F.col("alike") < k).drop("alike")
        if trait:
            left = left.withColumn(trait, F.lit(WITHHELD))
    return reduce(DataFrame.unionByName, released)


def research_release(clients: DataFrame, assignments: DataFrame, outcomes: DataFrame, k: int = 10) -> DataFrame:
    """Clients without names or keys: traits shared by at least ``k`` clients, services received, first and latest score.

    ``client_id`` is still there, to order rows by something that does not depend on it.
    """
    if k < 1:
        raise ValueError("k must be positive")
    band = F.coalesce(*[F.when(F.col("age").between(low, high), F.lit(f"{low}-{high}")) for low, high in AGE_BANDS], F.lit("unknown"))
    traits = clients.select("client_id", band.alias("own_age_band"), _listed("gender", GENDERS).alias("own_gender"),
                            _listed("housing_status", HOUSING_STATUSES).alias("own_housing_status"))
    own = [f"own_{t}" for t in TRAITS]
    combinations = staged(traits.groupBy(*own).agg(F.count(F.lit(1)).alias("n")).toDF(*TRAITS, "n"), "combinations")
    served = assignments.groupBy("client_id").agg(F.count(F.lit(1)).alias("services"))
    place = F.struct("assessment_date", "outcome_id")
    scores = outcomes.groupBy("client_id").agg(F.min_by("outcome_score", place).alias("first_score"), F.max_by("outcome_score", place).alias("latest_score"))
    return (traits.join(safe_groups(combinations, k), own).join(served, "client_id", "left").join(scores, "client_id", "left")
            .select("client_id", *TRAITS, F.coalesce("services", F.lit(0)).cast("bigint").alias("total_services"), "first_score", "latest_score"))
