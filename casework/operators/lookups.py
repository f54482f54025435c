"""Pickers and type-ahead search over programs, staff, the service catalogue and clients.

Search matches ``%term%`` the way SQL ``LIKE`` does, ignoring case and accents,
against the case-record key and both names of active clients.  The batch search
runs every term of the request log at once: each term has an anchor (up to three
literal characters every match must contain), clients are indexed by the
1-3 character grams of their folded fields, and the equi-join on the gram finds
candidates without pairing every term with every client.  Grams that no term is
anchored on are dropped before that join, by a small table of hashed anchors
whose size has a fixed bound.  The index rows carry
the folded fields, so candidates are tested where the join produces them; a term
without wildcards is a plain substring test, and only terms with ``%`` or ``_``
pay for a per-row ``LIKE`` pattern.  The result order depends only on the
client, so active clients are ranked once (a distributed sort under the case-
and accent-insensitive collation) and candidates are ordered by that integer
rank.  The per-term top 20 is a ``row_number`` filter that Spark limits per task
before the shuffle, so a term that matches most clients stays cheap; only those
top rows join back to the client fields they display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.text import ci_ai, fold, label_or_id, like_pattern, trim_ws
from casework.operators import ids

SEARCH_LIMIT = 20
_GRAM = 3
#: Places that anchors are hashed to, and so the most rows of the table of places in use.
_PLACES = 1 << 18


def active_programs(programs: DataFrame) -> DataFrame:
    """Active programs with a label that falls back to ``Program <id>``."""
    return (programs.where(F.col("is_active"))
            .select("program_id", "program_name",
                    label_or_id("program_name", "Program", "program_id").alias("label"))
            .orderBy(ci_ai(F.col("program_name")).asc_nulls_first(), "program_id"))


def active_staff(staff: DataFrame) -> DataFrame:
    """Active staff with a label that falls back to ``Staff <id>``."""
    return (staff.where(F.col("is_active"))
            .select("staff_id", "full_name", label_or_id("full_name", "Staff", "staff_id").alias("label"))
            .orderBy(ci_ai(F.col("full_name")).asc_nulls_first(), "staff_id"))


def list_services(catalog: DataFrame) -> DataFrame:
    """The whole catalogue as stored, by label (case- and accent-insensitive), then id."""
    return (catalog.select("service_id", "service_type")
            .orderBy(ci_ai(F.col("service_type")).asc_nulls_first(), "service_id"))


def distinct_service_types(catalog: DataFrame) -> DataFrame:
    """One entry per trimmed label ignoring case: the lowest id and that row's spelling."""
    labelled = (catalog.select("service_id", trim_ws("service_type").alias("label"))
                .where(F.col("label") != F.lit("")))
    first = F.min(F.struct("service_id", "label")).alias("f")
    return (labelled.groupBy(F.lower("label").alias("_key")).agg(first)
            .select(F.col("f.service_id").alias("service_id"), F.col("f.label").alias("service_type"),
                    "_key")
            .orderBy("_key", "service_id").drop("_key"))


def _client_label() -> Column:
    names = trim_ws(F.concat(F.coalesce("last_name", F.lit("")), F.lit(", "),
                             F.coalesce("first_name", F.lit(""))))
    key = F.col("external_client_key")
    return F.when(key.isNull() | (key == F.lit("")), names).otherwise(
        F.concat(names, F.lit(" ("), key, F.lit(")")))


def _searchable(clients: DataFrame) -> DataFrame:
    return (clients.where(F.col("is_active"))
            .select("client_id", "external_client_key", "first_name", "last_name",
                    fold("external_client_key").alias("_fk"), fold("first_name").alias("_ff"),
                    fold("last_name").alias("_fl")))


def _matches(pattern: str) -> Column:
    return (F.coalesce(F.col("_fk").like(pattern), F.lit(False))
            | F.coalesce(F.col("_ff").like(pattern), F.lit(False))
            | F.coalesce(F.col("_fl").like(pattern), F.lit(False)))


def _search_order() -> list[Column]:
    return [ci_ai(F.col("last_name")).asc_nulls_first(), ci_ai(F.col("first_name")).asc_nulls_first(),
            F.col("client_id").asc()]


def search_clients(clients: DataFrame, q: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Active clients whose key or name contains the trimmed term; the first ``limit`` matches."""
    spark = clients.sparkSession
    prepared = spark.range(1).select(trim_ws(F.lit(q)).alias("t")).select(
        "t", like_pattern(fold(F.col("t"))).alias("p")).first()
    out_cols = ["client_id", "external_client_key", "first_name", "last_name"]
    if not prepared["t"]:
        return clients.where(F.lit(False)).select(*out_cols, F.lit(None).cast("string").alias("label"))
    pattern = "%" + prepared["p"] + "%"
    return (_searchable(clients).where(_matches(pattern))
            .select(*out_cols, _client_label().alias("label"))
            .orderBy(*_search_order()).limit(limit))


def search_terms(requests: DataFrame) -> DataFrame:
    """Distinct non-empty search terms of the client type-ahead found in the request log."""
    prefix = "/api/lookups/clients?q="
    raw = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    # A literal '+' is a plus sign here, not an encoded space.
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return (requests.where(F.col("path").startswith(prefix))
            .select(trim_ws(decoded).alias("term"))
            .where(F.col("term").isNotNull() & (F.col("term") != F.lit("")))
            .distinct())


def _grams(c: Column, n: int) -> Column:
    """All substrings of length ``n`` of ``c`` (empty array when shorter or NULL)."""
    length = F.coalesce(F.length(c), F.lit(0))
    return F.when(length >= n, F.transform(F.sequence(F.lit(1), length - n + 1),
                                           lambda i: F.substring(c, i, n))) \
        .otherwise(F.array().cast("array<string>"))


def _anchor(pattern: Column) -> Column:
    """Up to three leading characters of the longest literal run of a LIKE pattern."""
    literal_runs = F.split(F.regexp_replace(pattern, r"\\(.)|([%_])", "$1\u0000$2\u0000"),
                           "\u0000")
    # Escaped characters keep their text; wildcards become their own runs and are dropped.
    runs = F.filter(literal_runs, lambda r: (r != F.lit("%")) & (r != F.lit("_")))
    longest = F.aggregate(runs, F.lit(""),
                          lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    return F.substring(longest, 1, _GRAM)


def _place(gram: str) -> Column:
    return F.pmod(F.hash(gram), F.lit(_PLACES))


def _anchored(indexed: DataFrame, terms: DataFrame) -> DataFrame:
    """The index rows whose gram may be the anchor of a term; all others are dropped where they are made."""
    used = terms.select(_place("_anchor").alias("_place")).distinct()
    return indexed.withColumn("_place", _place("_gram")).join(F.broadcast(used), "_place", "left_semi").drop("_place")


def _field_matches(field: str) -> Column:
    """``field`` contains the term: a substring test for literal terms, ``LIKE`` otherwise."""
    literal = F.col(field).contains(F.col("_literal"))
    pattern = F.expr(f"{field} LIKE concat('%', _pattern, '%')")
    return F.coalesce(F.when(F.col("_literal").isNotNull(), literal).otherwise(pattern), F.lit(False))


def search_clients_batch(clients: DataFrame, terms: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The client search for every term in ``terms`` (column ``term``), top ``limit`` per term."""
    prepared = (terms.select("term").distinct()
                .withColumn("_pattern", like_pattern(fold(F.col("term")))))
    prepared = (prepared.withColumn("_anchor", _anchor(F.col("_pattern")))
                .withColumn("_literal", F.when(~F.col("_pattern").rlike(r"[%_\\]"), F.col("_pattern"))))
    searchable = ids.assign_ids(_searchable(clients), _search_order(), "_rank", 0)
    fields = [F.col("_fk"), F.col("_ff"), F.col("_fl")]
    grams = F.array_distinct(F.flatten(F.array(
        F.array(F.lit("")), *[_grams(f, n) for f in fields for n in range(1, _GRAM + 1)])))
    indexed = searchable.select("client_id", "_rank", "_fk", "_ff", "_fl", F.explode(grams).alias("_gram"))
    matched = (_anchored(indexed, prepared).join(prepared, F.col("_gram") == F.col("_anchor"))
               .where(_field_matches("_fk") | _field_matches("_ff") | _field_matches("_fl"))
               .select("term", "client_id", "_rank"))
    w = Window.partitionBy("term").orderBy("_rank")
    top = matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    shown = searchable.select("client_id", "external_client_key", "first_name", "last_name")
    return (top.join(shown, "client_id")
            .select("term", F.col("rank").cast("int").alias("rank"), "client_id", "external_client_key",
                    "first_name", "last_name", _client_label().alias("label")))
