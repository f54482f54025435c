"""The web application's request log: routes, de-duplication and typed bodies.

The log ships some requests twice; copies share their ``request_id`` and are
identical, so one row per ``request_id`` is kept.  Route helpers pick the calls
of one endpoint, and body helpers read the JSON fields each endpoint accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.json_fields import parse_body

ADD_SERVICE = "/api/data/add-service"
CLIENTS = "/api/data/clients"
REGISTER = "/api/auth/register"
LOGIN = "/api/auth/login"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated log rows are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def route(requests: DataFrame, method: str, path: str) -> DataFrame:
    """Distinct requests of one method and exact path, with the parsed body as ``_v``."""
    calls = requests.where((F.col("method") == F.lit(method)) & (F.col("path") == F.lit(path)))
    return distinct_requests(calls).withColumn("_v", parse_body("body"))


def client_update_route(requests: DataFrame) -> DataFrame:
    """Distinct ``PUT /api/data/clients/<id>`` requests with the id as ``_target``, NULL if it is none."""
    calls = requests.where((F.col("method") == F.lit("PUT"))
                           & F.col("path").startswith(CLIENTS + "/"))
    return (distinct_requests(calls)
            .withColumn("_v", parse_body("body"))
            .withColumn("_target", edited_client("path")))


def edited_client(path: str) -> Column:
    """The client id that ends the path of an edit request; NULL unless it is a positive integer."""
    target = F.element_at(F.split(F.col(path), "/"), -1)
    number = F.when(target.rlike(r"^[0-9]+$"), target.try_cast("long"))
    return F.when(number > 0, number)


def reason_of(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, NULL when every check passes."""
    out = None
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out if out is not None else F.lit(None))
    return out.cast("string")
