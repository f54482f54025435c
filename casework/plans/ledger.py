"""The ledger of recorded contact submissions, for batch runs and streams alike.

Each request has one row, which holds its outcome and, if accepted, the contact.  A run
only adds files, laid out by outcome: ``status=accepted`` is the table of new contacts,
``status=rejected`` the side table of rejects with their reasons.  As both tables are
made of the same rows, a run that stops part-way leaves some requests fully recorded and
the others not at all, and the next run over the same log adds exactly the missing ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casework.operators import ingest


def recorded(spark: SparkSession, ledger: str) -> DataFrame | None:
    """Every recorded request, one row each; None before the first run."""
    try:
        return spark.read.schema(ingest.RECORDED_SCHEMA).parquet(ledger).select(*ingest.RECORDED_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def record(ledger: str, requests: DataFrame, clients: DataFrame, programs: DataFrame, catalog: DataFrame,
           staff: DataFrame, contacts: DataFrame) -> None:
    """Add the outcome of each contact submission in ``requests`` that the ledger does not hold yet."""
    new = ingest.record_contacts(requests, clients, programs, catalog, staff, contacts,
                                 recorded(requests.sparkSession, ledger))
    new.write.partitionBy("status").parquet(f"{ledger}/run={uuid.uuid4().hex}")
