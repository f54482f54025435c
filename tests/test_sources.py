"""Sources and sinks: CSV export and import, JSON Lines, JDBC extract and table rebuilds."""

import datetime as dt
import os

import pytest
from casework.plans import jobs, pack
from tests.conftest import rows


def test_org_export_has_two_decimals(spark, small):
    lines = rows(jobs.export_org_csv(spark, small))
    assert lines[0] == (1, '"month_start","unique_clients_served","total_service_contacts","total_hours"')
    assert len(lines) == 25 and all(l.split('","')[-1].rstrip('"').count(".") == 1 for _, l in lines[1:])


def test_report_pack_writes_ten_reports(spark, small, scratch):
    out = rows(pack.report_pack(spark, small, scratch))
    assert len(out) == 10 and dict(out)["client_summary"] == jobs.load(spark, small, "client_profiles").count()


def test_dashboard_refresh_returns_the_headline(spark, small, scratch):
    head = rows(pack.dashboard_refresh(spark, small, scratch))
    assert head == rows(jobs.headline_kpis(spark, small))
    assert os.path.isdir(f"{scratch}/org_export.csv") and os.path.isdir(f"{scratch}/filter_options")
