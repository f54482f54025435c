"""Streams equal their batch counterparts, across batches, late rows and restarts."""

import os

from pyspark.sql import functions as F

from casework.operators import accounts, ingest, kpis
from casework.plans import jobs, ledger
from casework.streaming import jobs as streams
from tests.conftest import rows


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in a scrambled order of arrival, newest ids first."""
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        part = f"{folder}/stage{i}"
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(part)
        files.append(part)
    return files


def _deliver(staging, files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(f"{f}/{name}", f"{target}/{os.path.basename(f)}-{name}")


def test_org_and_program_streams_survive_a_restart(spark, small, scratch):
    contacts = jobs.load(spark, small, "service_contacts")
    programs = jobs.load(spark, small, "programs")
    files = _split(contacts, f"{scratch}/stage", 4, "client_service_id")
    inbox = f"{scratch}/inbox"
    _deliver(scratch, files[:2], inbox)
    for round_ in range(2):
        s = streams.stream_table(spark, inbox, "service_contacts", max_files_per_trigger=1)
        streams.start_org_monthly(s, f"{scratch}/org", f"{scratch}/ck_org").awaitTermination()
        s = streams.stream_table(spark, inbox, "service_contacts", max_files_per_trigger=1)
        streams.start_program_monthly(s, programs, f"{scratch}/prog", f"{scratch}/ck_prog").awaitTermination()
        if round_ == 0:
            _deliver(scratch, files[2:], inbox)
    assert sorted(rows(streams.published(spark, f"{scratch}/org"))) == \
        sorted(rows(kpis.org_monthly(contacts, limit=None)))
    assert sorted(rows(streams.published(spark, f"{scratch}/prog"))) == \
        sorted(rows(kpis.program_monthly(contacts, programs, limit=None)))


def test_caseload_and_login_streams_equal_batch(spark, small, scratch):
    contacts = jobs.load(spark, small, "service_contacts")
    staff, clients = jobs.load(spark, small, "staff"), jobs.load(spark, small, "client_profiles")
    reqs, users = jobs.load(spark, small, "api_requests"), jobs.load(spark, small, "app_users")
    inbox_c, inbox_r = f"{scratch}/c", f"{scratch}/r"
    _deliver(scratch, _split(contacts, f"{scratch}/sc", 3, "client_service_id"), inbox_c)
    _deliver(scratch, _split(reqs, f"{scratch}/sr", 3, "received_at"), inbox_r)
    s = streams.stream_table(spark, inbox_c, "service_contacts", max_files_per_trigger=1)
    streams.start_staff_caseload(s, staff, clients, f"{scratch}/cl", f"{scratch}/ck1").awaitTermination()
    assert sorted(rows(streams.published(spark, f"{scratch}/cl"))) == \
        sorted(rows(kpis.staff_caseload(contacts, staff, clients)))
    s = streams.stream_table(spark, inbox_r, "api_requests", max_files_per_trigger=1)
    streams.start_last_login(s, users, f"{scratch}/ll", f"{scratch}/ck2").awaitTermination()
    assert sorted(rows(streams.published(spark, f"{scratch}/ll"))) == \
        sorted(rows(accounts.apply_last_login(users, accounts.sign_ins(reqs))))


def _without_keys(rs):
    """Recorded rows without their new keys, whose exact values a stream may choose."""
    return sorted((r[0], r[1], r[4:]) for r in rs)


def test_contact_stream_matches_batch_recording(spark, small, scratch):
    reqs = jobs.load(spark, small, "api_requests")
    statics = [jobs.load(spark, small, n) for n in ("client_profiles", "programs", "service_catalog", "staff",
                                                   "service_contacts")]
    files = _split(reqs, f"{scratch}/stage", 3, "received_at")
    inbox = f"{scratch}/inbox"
    _deliver(scratch, files[:1], inbox)
    for round_ in range(2):
        s = streams.stream_table(spark, inbox, "api_requests", max_files_per_trigger=1)
        streams.start_contact_recording(s, *statics, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        if round_ == 0:
            _deliver(scratch, files[1:], inbox)
    got = rows(ledger.recorded(spark, f"{scratch}/out"))
    batch = rows(ingest.record_contacts(reqs, *statics))
    assert len(got) == len({r[0] for r in got}) == len(batch)
    assert _without_keys(got) == _without_keys(batch)
    keys = [r[3] for r in got if r[1] == "accepted"]
    top = statics[-1].agg(F.max("client_service_id")).first()[0]
    assert len(keys) == len(set(keys)) and min(keys) > top


def test_readers_find_a_complete_result_while_the_next_is_written(spark, scratch):
    streams._publish(spark.range(5), scratch, 0)
    spark.range(2).write.parquet(f"{scratch}/versions/unfinished")
    assert streams.published(spark, scratch).count() == 5
    streams._publish(spark.range(7), scratch, 1)
    assert streams.published(spark, scratch).count() == 7
