"""Application accounts: roles, access audits, duplicate emails, sign-ins and provisioning.

Access rules are data: each resource lists the role names that may reach it, or
none when any signed-in user may.  Every user's roles are gathered once (a
bounded set per user) and compared with the rules by ``arrays_overlap``; the
seven resources are generated per user by ``explode``, not by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.json_fields import is_object, json_clean_string
from casework.functions.text import trim_ws
from casework.operators import ids, requests as rq
from casework.operators.integrity import with_shared_value
from casework.session import checkpointed

# Application resources and the role names permitted to reach them; None means any signed-in user.
ACCESS_POLICY: list[tuple[str, list[str] | None]] = [
    ("org_monthly", ["Executive", "Admin"]),
    ("staff_caseload", ["Executive", "Admin"]),
    ("program_monthly", ["ProgramDirector", "Executive", "Admin"]),
    ("update_client", ["Staff", "Admin"]),
    ("add_service", ["Staff", "Admin"]),
    ("lookups", None),
    ("create_client", None),
]

# Role-gated routes of the request log and the resource each one reaches.
GATED_ROUTES: list[tuple[str, str, str]] = [
    ("GET", "/api/kpi/org-monthly", "org_monthly"),
    ("GET", "/api/kpi/staff-caseload", "staff_caseload"),
    ("GET", "/api/kpi/program-monthly", "program_monthly"),
    ("POST", "/api/data/add-service", "add_service"),
]
UPDATE_CLIENT_PREFIX = "/api/data/clients/"


def _policy_array() -> Column:
    return F.array(*[F.struct(F.lit(res).alias("resource"),
                              (F.array(*[F.lit(r) for r in roles]) if roles is not None
                               else F.lit(None).cast("array<string>")).alias("permitted"))
                     for res, roles in ACCESS_POLICY])


def user_roles(user_roles_df: DataFrame, roles: DataFrame) -> DataFrame:
    """Per user id, the sorted distinct role names linked to it (links to unknown roles ignored)."""
    return (user_roles_df.select("user_id", "role_id")
            .join(roles.select("role_id", "role_name"), "role_id")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("role_name")).alias("roles")))


def users_with_roles(users: DataFrame, user_roles_df: DataFrame, roles: DataFrame,
                     email: str | None = None) -> DataFrame:
    """Every user with the sorted list of its role names (empty, never NULL)."""
    base = users if email is None else users.where(F.col("email") == F.lit(email))
    return (base.join(user_roles(user_roles_df, roles), "user_id", "left")
            .select(*[F.col(c) for c in users.columns],
                    F.coalesce("roles", F.array().cast("array<string>")).alias("roles")))


def _allowed(active: Column, held: Column, permitted: Column) -> Column:
    overlap = F.coalesce(F.arrays_overlap(held, permitted), F.lit(False))
    return F.coalesce(active, F.lit(False)) & (permitted.isNull() | overlap)


def access_matrix(with_roles: DataFrame) -> DataFrame:
    """(user, resource, allowed) for every user and every resource of :data:`ACCESS_POLICY`."""
    return (with_roles.select("user_id", "is_active", "roles", F.explode(_policy_array()).alias("p"))
            .select("user_id", F.col("p.resource").alias("resource"),
                    _allowed(F.col("is_active"), F.col("roles"), F.col("p.permitted")).alias("allowed")))


def request_access_audit(requests: DataFrame, with_roles: DataFrame) -> DataFrame:
    """For each role-gated call in the log, whether its caller was entitled to it."""
    resource = None
    for method, path, res in GATED_ROUTES:
        cond = (F.col("method") == F.lit(method)) & (F.col("path") == F.lit(path))
        resource = F.when(cond, F.lit(res)) if resource is None else resource.when(cond, F.lit(res))
    resource = resource.when((F.col("method") == F.lit("PUT"))
                             & F.col("path").startswith(UPDATE_CLIENT_PREFIX), F.lit("update_client"))
    calls = (rq.distinct_requests(requests.select("request_id", "method", "path", "user_id"))
             .select("request_id", "user_id", resource.alias("resource"))
             .where(F.col("resource").isNotNull()))
    policy = F.map_from_arrays(F.array(*[F.lit(r) for r, _ in ACCESS_POLICY]),
                               F.array(*[(F.array(*[F.lit(x) for x in roles]) if roles is not None
                                          else F.lit(None).cast("array<string>"))
                                         for _, roles in ACCESS_POLICY]))
    callers = with_roles.select(F.col("user_id").alias("_uid"), "is_active", "roles")
    joined = calls.join(callers, calls["user_id"] == callers["_uid"], "left")
    allowed = F.col("_uid").isNotNull() & _allowed(F.col("is_active"), F.col("roles"),
                                                   F.element_at(policy, F.col("resource")))
    return joined.select("request_id", "user_id", "resource", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Groups of users whose emails match once trimmed and lower-cased."""
    keyed = users.select(F.lower(trim_ws("email")).alias("email_key"), "user_id")
    return (with_shared_value(keyed, "email_key").groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .orderBy("email_key"))


def sign_ins(requests: DataFrame) -> DataFrame:
    """Successful sign-ins of the log: (user_id, signed_in_at)."""
    return (requests.where((F.col("method") == F.lit("POST")) & (F.col("path") == F.lit(rq.LOGIN))
                           & F.col("user_id").isNotNull())
            .select("user_id", F.col("received_at").alias("signed_in_at")))


def apply_last_login(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Move each active user's ``last_login_at`` forward to its latest sign-in in ``logins``."""
    latest = logins.groupBy("user_id").agg(F.max("signed_in_at").alias("_latest"))
    moved = F.when(F.col("is_active") & F.col("_latest").isNotNull(),
                   F.greatest(F.col("last_login_at"), F.col("_latest"))).otherwise(F.col("last_login_at"))
    return (users.join(latest, "user_id", "left")
            .select(*[moved.alias(c) if c == "last_login_at" else F.col(c) for c in users.columns]))


def provision_users(users: DataFrame, roles: DataFrame, requests: DataFrame,
                    role: str = "Staff") -> DataFrame:
    """Validate registration requests and number the accepted ones as new users.

    Emails compare trimmed and lower-cased: a request is rejected when its email
    belongs to an existing user or to an earlier accepted request.  Accepted users
    get consecutive ids above the current maximum, in request order.
    """
    _role_id(roles, role)
    reg = rq.route(requests, "POST", rq.REGISTER)
    parsed = reg.select("request_id", is_object(F.col("_v")).alias("_obj"),
                        json_clean_string(F.col("_v"), "email").alias("email"),
                        json_clean_string(F.col("_v"), "full_name").alias("full_name"))
    parsed = parsed.withColumn("_key", F.lower("email"))
    taken = users.select(F.lower(trim_ws("email")).alias("_key")).distinct().withColumn("_taken", F.lit(True))
    parsed = parsed.join(taken, "_key", "left")
    valid = F.col("_obj") & F.col("email").isNotNull() & F.col("full_name").isNotNull()
    # Among valid requests for a free email only the earliest is accepted: a partial
    # aggregate per email, however many requests name the same address.
    firsts = (parsed.where(valid & F.col("_taken").isNull())
              .groupBy("_key").agg(F.min("request_id").alias("request_id"))
              .select("request_id", F.lit(True).alias("_earliest")))
    checked = parsed.join(firsts, "request_id", "left")
    reason = rq.reason_of((~F.col("_obj"), "body is not a JSON object"),
                          (F.col("email").isNull(), "email is required"),
                          (F.col("full_name").isNull(), "full_name is required"),
                          (F.col("_taken").isNotNull(), "email already registered"),
                          (F.col("_earliest").isNull(), "email repeats an earlier registration"))
    # Parsed once: the accepted and the rejected requests both come from this copy.
    checked = checkpointed(checked.withColumn("reason", reason))
    accepted = ids.assign_ids(checked.where(F.col("reason").isNull()), "request_id", "user_id",
                              ids.max_key(users, "user_id"))
    out_cols = ["request_id", "status", "reason", "user_id", "email", "full_name", "role_name"]
    acc = accepted.select("request_id", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"),
                          "user_id", "email", "full_name", F.lit(role).alias("role_name"))
    rej = checked.where(F.col("reason").isNotNull()).select(
        "request_id", F.lit("rejected").alias("status"), "reason", F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("full_name"),
        F.lit(None).cast("string").alias("role_name"))
    return acc.unionByName(rej).select(*out_cols)


def provisioned_tables(result: DataFrame, users: DataFrame, user_roles_df: DataFrame,
                       roles: DataFrame, role: str = "Staff") -> tuple[DataFrame, DataFrame]:
    """The user and user-role tables with the accepted registrations added."""
    acc = result.where(F.col("status") == F.lit("accepted"))
    new_users = acc.select("user_id", "email", "full_name", F.lit(True).alias("is_active"),
                           F.lit(None).cast("timestamp").alias("last_login_at"))
    links = acc.select("user_id", F.lit(_role_id(roles, role)).cast("long").alias("role_id"))
    return (users.unionByName(new_users.select(*users.columns)),
            user_roles_df.unionByName(links.select(*user_roles_df.columns)))


def _role_id(roles: DataFrame, role: str) -> int:
    found = roles.where(F.col("role_name") == F.lit(role)).select("role_id").limit(1).collect()
    if not found:
        raise ValueError(f"no role named {role!r}")
    return int(found[0]["role_id"])
