"""Reference SQL (DuckDB dialect) for the monthly KPIs and dashboard tables."""

from casework.operators.ingest_sql import RECORD_CONTACTS
from casework.operators.lookups_sql import trim_ws

# round(minutes / 60, 2) half away from zero, exact on integers.
_HOURS = ("(CASE WHEN {m} >= 0 THEN (10 * {m} + 3) // 6 ELSE -((10 * (-{m}) + 3) // 6) END) / 100.0")

_ORG = f"""
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT client_id) AS BIGINT) AS unique_clients_served,
       CAST(COUNT(*) AS BIGINT) AS total_service_contacts,
       {_HOURS.format(m='CAST(SUM(duration_minutes) AS BIGINT)')} AS total_hours
FROM service_contacts GROUP BY 1
"""

ORG_MONTHLY = f"{_ORG} ORDER BY month_start DESC LIMIT 24"
ORG_MONTHLY_HISTORY = f"{_ORG} ORDER BY month_start DESC"

_PROGRAM = """
SELECT p.program_id, p.program_name, CAST(date_trunc('month', sc.service_date) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT sc.client_id) AS BIGINT) AS unique_clients_served,
       CAST(COUNT(*) AS BIGINT) AS total_contacts,
       CAST(SUM(sc.duration_minutes) AS BIGINT) AS total_minutes
FROM service_contacts sc JOIN programs p ON p.program_id = sc.program_id
GROUP BY 1, 2, 3
"""
_PROGRAM_ORDER = "ORDER BY month_start DESC, program_name COLLATE nocase.noaccent NULLS FIRST, program_id"

PROGRAM_MONTHLY = f"{_PROGRAM} {_PROGRAM_ORDER} LIMIT 500"
PROGRAM_MONTHLY_HISTORY = f"{_PROGRAM} {_PROGRAM_ORDER}"

_CASELOAD = """
SELECT s.staff_id, s.full_name, CAST(COUNT(DISTINCT sc.client_id) AS BIGINT) AS active_caseload
FROM staff s
LEFT JOIN (SELECT sc.staff_id, sc.client_id FROM service_contacts sc
           JOIN client_profiles c ON c.client_id = sc.client_id AND c.is_active
           WHERE {where}) sc ON sc.staff_id = s.staff_id
WHERE s.is_active
GROUP BY s.staff_id, s.full_name
ORDER BY active_caseload DESC, s.full_name COLLATE nocase.noaccent NULLS FIRST, s.staff_id
"""
STAFF_CASELOAD = _CASELOAD.format(where="TRUE")
STAFF_CASELOAD_RECENT = _CASELOAD.format(
    where="sc.service_date > DATE '2026-12-31' - INTERVAL 90 DAY AND sc.service_date <= DATE '2026-12-31'")

FILTER_KPIS_SCREEN = f"SELECT * FROM ({PROGRAM_MONTHLY}) {_PROGRAM_ORDER} LIMIT 60"

PROGRAM_CONTACT_ROLLUP = f"""
SELECT COALESCE(NULLIF(program_name, ''), 'Unknown') AS program_name,
       CAST(SUM(total_contacts) AS BIGINT) AS total_contacts
FROM ({PROGRAM_MONTHLY}) GROUP BY 1 ORDER BY 1
"""

ORG_TREND = f"""
SELECT month_start, COALESCE(total_service_contacts, 0) AS contacts, COALESCE(total_hours, 0.0) AS hours
FROM ({ORG_MONTHLY}) ORDER BY month_start
"""

HEADLINE_KPIS = f"""
WITH org AS ({ORG_MONTHLY}), prog AS ({PROGRAM_MONTHLY}),
latest AS (SELECT * FROM org ORDER BY month_start DESC LIMIT 1)
SELECT l.month_start AS latest_month, l.unique_clients_served, l.total_service_contacts, l.total_hours,
       (SELECT CAST(COUNT(DISTINCT program_name) AS BIGINT) FROM prog WHERE program_name <> '') AS active_programs
FROM (SELECT 1) one LEFT JOIN latest l ON TRUE
"""

FILTER_OPTIONS = f"""
WITH org AS ({ORG_MONTHLY}), prog AS ({PROGRAM_MONTHLY})
SELECT 'month' AS dimension, strftime(month_start, '%Y-%m-%d') AS value,
       CAST(ROW_NUMBER() OVER (ORDER BY month_start DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT month_start FROM org WHERE month_start IS NOT NULL)
UNION ALL
SELECT 'program', program_name, CAST(ROW_NUMBER() OVER (ORDER BY program_name) AS INTEGER)
FROM (SELECT DISTINCT program_name FROM prog WHERE program_name IS NOT NULL AND program_name <> '')
"""

SERVICE_MODE_MIX = """
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month_start,
       coalesce(nullif(lower(regexp_replace(service_mode, '[^\\pL\\pN]', '', 'g')), ''), 'unknown') AS service_mode,
       CAST(COUNT(*) AS BIGINT) AS total_contacts, CAST(SUM(duration_minutes) AS BIGINT) AS total_minutes
FROM service_contacts GROUP BY 1, 2 ORDER BY month_start DESC, service_mode
"""

# The program-month table after recording the log's contact submissions: the full history over the
# contact table plus the accepted submissions (what the upsert must converge to).
REFRESH_PROGRAM_MONTHLY = f"""
WITH recorded AS ({RECORD_CONTACTS}),
all_contacts AS (
  SELECT client_id, program_id, service_date, duration_minutes FROM service_contacts
  UNION ALL
  SELECT client_id, program_id, service_date, duration_minutes FROM recorded WHERE status = 'accepted')
{_PROGRAM.replace("FROM service_contacts sc", "FROM all_contacts sc")} {_PROGRAM_ORDER}
"""

_SERVED = f"""
SELECT CAST(year(sc.service_date) AS INTEGER) AS service_year, sc.program_id, sc.client_id,
       coalesce(nullif(lower({trim_ws('c.gender')}), ''), 'unknown') AS gender,
       coalesce(nullif(lower({trim_ws('c.housing_status')}), ''), 'unknown') AS housing_status
FROM service_contacts sc LEFT JOIN client_profiles c ON c.client_id = sc.client_id
"""
_YEARLY = """
SELECT service_year, {program} AS program_id, '{dimension}' AS dimension, {value} AS value,
       COUNT(DISTINCT client_id) AS unique_clients, COUNT(*) AS total_contacts FROM served GROUP BY ALL
"""
YEARLY_UNDUPLICATED_CLIENTS = f"WITH served AS ({_SERVED}) " + " UNION ALL ".join(
    _YEARLY.format(program=program, dimension=dimension, value=value)
    for program in ("program_id", "CAST(NULL AS BIGINT)")
    for dimension, value in (("all", "'all'"), ("gender", "gender"), ("housing_status", "housing_status"))
) + " ORDER BY service_year, program_id NULLS FIRST, dimension, value"

LATE_CONTACT_REPORT = """
SELECT CAST(date_trunc('month', c.service_date) AS DATE) AS month_start, COUNT(*) AS total_contacts,
       COUNT(*) FILTER (date_trunc('month', r.recorded_at) > date_trunc('month', c.service_date)) AS late_contacts,
       COUNT(*) FILTER (r.recorded_at IS NULL) AS unknown_contacts
FROM service_contacts c LEFT JOIN contact_receipts r USING (client_service_id) GROUP BY 1 ORDER BY 1
"""
