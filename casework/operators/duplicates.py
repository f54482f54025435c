"""Client records that describe the same person: finding them and merging them.

Two records match if they share their case-record key, or their date of birth and a name
that differs by at most one character.  Nearly equal names are found without comparing pairs:
a name stands under one entry for each character that may be left out of it, and for each
place where another name may have one more.  Names under the same entry of one date of birth
all match each other, and any two matching names share an entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.text import trim_ws
from casework.operators.components import connected_components
from casework.session import staged

#: Date of birth that stands for an unknown one.
UNKNOWN_DOB = dt.date(1900, 1, 1)

MERGED_COLUMNS = ["external_client_key", "first_name", "last_name", "dob", "gender", "housing_status", "age", "enrollment_date"]


def _comparable(text: str) -> Column:
    return F.upper(trim_ws(text))


def _first_of_each(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (client_id, key) whose key occurs twice or more, with its smallest client_id as ``first``."""
    firsts = rows.groupBy(key).agg(F.min("client_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(firsts, key)


def name_entries(name: Column) -> Column:
    """The entries of a name: a place, and the name without the character there or with one missing there."""
    length = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda at: F.concat_ws(
        ":", at, F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, length)))
    missing = F.transform(F.sequence(F.lit(1), length + 1), lambda at: F.concat_ws(
        ":", at, F.substring(name, F.lit(1), at - 1), F.substring(name, at, length)))
    return F.concat(shorter, missing)


def matching_clients(clients: DataFrame) -> DataFrame:
    """Pairs (a, b) of matching clients that connect all that match, directly or through others."""
    keyed = (clients.select("client_id", _comparable("external_client_key").alias("record_key"))
             .where(F.col("record_key") != ""))
    same_key = _first_of_each(keyed, "record_key")

    known = clients.where(F.col("dob") != F.lit(UNKNOWN_DOB)).select(
        "client_id", "dob", _comparable("first_name").alias("first_name"), _comparable("last_name").alias("last_name"))
    people = (known.where((F.col("first_name") != "") & (F.col("last_name") != ""))
              .select("client_id", F.struct("dob", F.concat_ws(" ", "first_name", "last_name").alias("name")).alias("person")))
    same_name = _first_of_each(people, "person")

    # One client for each name, so an entry holds at most one name for each different character.
    names = people.groupBy("person").agg(F.min("client_id").alias("client_id"))
    entries = names.select("client_id", "person.dob", F.explode(name_entries(F.col("person.name"))).alias("entry"))
    similar = (entries.groupBy("dob", F.md5("entry").alias("entry")).agg(F.collect_set("client_id").alias("alike"))
               .where(F.size("alike") > 1)
               .select(F.array_min("alike").alias("a"), F.explode("alike").alias("b")))
    return (same_key.select(F.col("first").alias("a"), F.col("client_id").alias("b"))
            .unionByName(same_name.select(F.col("first").alias("a"), F.col("client_id").alias("b")))
            .unionByName(similar).where("a <> b").distinct())


def duplicate_client_groups(clients: DataFrame) -> DataFrame:
    """(client_id, group_id) of each client with a duplicate; a group is named by its smallest client_id."""
    return connected_components(matching_clients(clients)).select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"))


def _has_value(name: str, kind: str) -> Column:
    return trim_ws(name) != "" if kind == "string" else F.col(name).isNotNull()


def merged_profiles(clients: DataFrame, groups: DataFrame) -> DataFrame:
    """One client row for each group, with ``n_records``, and all other clients as they are.

    Each column comes from the group's record with the smallest client_id that has a value there.
    """
    kinds = dict(clients.dtypes)
    members = clients.join(groups, "client_id")
    best = [F.min(F.struct((~F.coalesce(_has_value(c, kinds[c]), F.lit(False))).alias("missing"), "client_id", F.col(c).alias("value"))).alias(c)
            for c in MERGED_COLUMNS]
    merged = members.groupBy("group_id").agg(*best, F.bool_or("is_active").alias("is_active"), F.count("*").alias("n_records"))
    merged = merged.select(F.col("group_id").alias("client_id"), *[F.col(f"{c}.value").alias(c) for c in MERGED_COLUMNS], "is_active", "n_records")
    alone = clients.join(groups, "client_id", "left_anti").withColumn("n_records", F.lit(1).cast("bigint"))
    return alone.select(*clients.columns, "n_records").unionByName(merged)


def moved_rows(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` of a table with a client_id, those of merged clients moved to the client that remains."""
    return rows.join(groups, "client_id", "left").select(
        *[F.coalesce("group_id", "client_id").alias(c) if c == "client_id" else F.col(c) for c in rows.columns])


def moved_assignments(assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Assignments after the merge; of a merged client's equal ones only the first stays."""
    members = groups.select("client_id", "group_id")
    merged = (assignments.join(members, "client_id").groupBy("group_id", "service_id", "staff_id")
              .agg(F.min("client_service_id").alias("client_service_id")))
    others = assignments.join(members, "client_id", "left_anti")
    return others.unionByName(merged.withColumnRenamed("group_id", "client_id")).select(assignments.columns)


def merge_duplicate_clients(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge the duplicates in ``tables`` (client_profiles, service_contacts, outcomes, client_services).

    Returns the remaining clients with ``n_records`` and the tables with their rows moved.
    """
    groups = staged(duplicate_client_groups(tables["client_profiles"]), "duplicates")
    new = {name: moved_rows(tables[name], groups) for name in ("service_contacts", "outcomes")}
    new["client_services"] = moved_assignments(tables["client_services"], groups)
    return merged_profiles(tables["client_profiles"], groups), new
