"""Reference SQL (DuckDB dialect) for client histories."""

from casework.operators.ingest_sql import VALID_UPDATES
from casework.operators.lookups_sql import trim_ws

SERVICES_BETWEEN_ASSESSMENTS = """
WITH a AS (
  SELECT outcome_id, client_id, assessment_date, outcome_score, LAG(assessment_date) OVER w AS previous_date, LAG(outcome_score) OVER w AS previous_score
  FROM outcomes WHERE client_id IN (SELECT client_id FROM client_profiles)
  WINDOW w AS (PARTITION BY client_id ORDER BY assessment_date, outcome_id)),
s AS (SELECT cs.client_id, s.service_date, s.duration_minutes FROM client_services cs JOIN services s USING (service_id))
SELECT a.outcome_id, a.client_id, a.previous_date, a.assessment_date, a.outcome_score - a.previous_score AS change_score,
       COUNT(s.client_id) AS n_sessions, CAST(coalesce(SUM(s.duration_minutes), 0) AS BIGINT) AS total_minutes
FROM a LEFT JOIN s ON s.client_id = a.client_id AND s.service_date > a.previous_date AND s.service_date <= a.assessment_date
WHERE a.previous_date IS NOT NULL GROUP BY ALL
"""

SERVICE_EPISODES = """
WITH c AS (
  SELECT *, service_date - LAG(service_date) OVER (PARTITION BY client_id ORDER BY service_date, client_service_id) AS gap FROM service_contacts),
e AS (
  SELECT *, COUNT(*) FILTER (gap > 90) OVER (PARTITION BY client_id ORDER BY service_date, client_service_id) AS episode FROM c)
SELECT client_id, MIN(service_date) AS start_date, MAX(service_date) AS end_date, COUNT(*) AS n_contacts,
       COUNT(DISTINCT program_id) AS n_programs, CAST(SUM(duration_minutes) AS BIGINT) AS total_minutes
FROM e GROUP BY client_id, episode
"""

_FIELDS = "external_client_key, first_name, last_name, dob, gender, housing_status"

CLIENT_PROFILE_HISTORY = f"""
WITH {VALID_UPDATES},
u AS (
  SELECT client_id, request_id, received_at, user_id, {_FIELDS} FROM ok
  UNION ALL SELECT client_id, -1, NULL, NULL, {_FIELDS} FROM client_profiles),
c AS (
  SELECT *, row({_FIELDS}) IS DISTINCT FROM LAG(row({_FIELDS})) OVER (PARTITION BY client_id ORDER BY request_id) AS changed FROM u),
n AS (
  SELECT *, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, MAX(received_at) OVER w AS valid_from
  FROM c WHERE changed OR request_id = -1 WINDOW w AS (PARTITION BY client_id ORDER BY request_id))
SELECT client_id, version, {_FIELDS}, valid_from, LEAD(valid_from) OVER (PARTITION BY client_id ORDER BY version) AS valid_to,
       user_id AS changed_by
FROM n
"""

HOUSING_MOVES = f"""
WITH h AS ({CLIENT_PROFILE_HISTORY}),
s AS (
  SELECT client_id, version, valid_from, lower({trim_ws('housing_status')}) AS to_status FROM h WHERE {trim_ws('housing_status')} <> ''),
m AS (SELECT *, LAG(to_status) OVER (PARTITION BY client_id ORDER BY version) AS from_status FROM s)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month_start, from_status, to_status, COUNT(*) AS n_moves, COUNT(DISTINCT client_id) AS n_clients
FROM m WHERE from_status <> to_status GROUP BY ALL
"""

CLIENT_CASE_FILES = """
WITH e AS (
  SELECT 'contact' AS kind, client_service_id AS source_id, client_id, service_date AS entry_date, s.service_type AS label, staff_id,
         duration_minutes AS minutes, CAST(NULL AS INTEGER) AS score
  FROM service_contacts LEFT JOIN service_catalog s USING (service_id)
  UNION ALL
  SELECT 'session', client_service_id, client_id, service_date, service_type, staff_id, duration_minutes, NULL
  FROM client_services JOIN services USING (service_id)
  UNION ALL
  SELECT 'assessment', outcome_id, client_id, assessment_date, notes, NULL, NULL, outcome_score FROM outcomes)
SELECT kind, source_id, client_id, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY entry_date, kind, source_id) AS position,
       entry_date, label, staff_id, minutes, score
FROM e WHERE client_id IN (SELECT client_id FROM client_profiles)
"""

WAITING_TIMES = """
WITH w AS (
  SELECT CAST(year(enrollment_date) AS INTEGER) AS enrollment_year, enrollment_date,
         (SELECT MIN(service_date) FROM service_contacts s
          WHERE s.client_id = c.client_id AND service_date BETWEEN enrollment_date AND DATE '2026-12-31') AS first_date
  FROM client_profiles c WHERE enrollment_date <= DATE '2026-12-31'),
t AS (SELECT enrollment_year, first_date IS NOT NULL AS served, coalesce(first_date, DATE '2026-12-31') - enrollment_date AS wait FROM w),
d AS (SELECT enrollment_year, wait, COUNT(*) FILTER (served) AS s FROM t GROUP BY ALL),
r AS (SELECT *, (SELECT COUNT(*) FROM t WHERE t.enrollment_year = d.enrollment_year AND t.wait >= d.wait) AS r FROM d)
SELECT y.enrollment_year, CAST(k.days AS INTEGER) AS days, y.n AS n_clients,
       CAST(coalesce((SELECT SUM(s) FROM r WHERE r.enrollment_year = y.enrollment_year AND wait <= k.days), 0) AS BIGINT) AS n_served,
       1 - coalesce((SELECT product(1 - s / r) FROM r WHERE r.enrollment_year = y.enrollment_year AND wait <= k.days), 1) AS share_served
FROM (SELECT enrollment_year, COUNT(*) AS n FROM t GROUP BY 1) y CROSS JOIN (VALUES (7), (30), (90), (365)) k(days)
"""

FOLLOW_UP_LIST = """
WITH s AS (SELECT * FROM service_contacts WHERE service_date <= DATE '2026-12-31')
SELECT client_id, first_name, last_name, last_contact_date, CAST(DATE '2026-12-31' - last_contact_date AS INTEGER) AS days_since, last_staff_id
FROM (SELECT c.*, (SELECT MAX(service_date) FROM s WHERE s.client_id = c.client_id) AS last_contact_date,
             (SELECT arg_max(staff_id, row(service_date, client_service_id)) FROM s WHERE s.client_id = c.client_id AND staff_id IS NOT NULL) AS last_staff_id
      FROM client_profiles c WHERE is_active)
WHERE last_contact_date IS NULL OR last_contact_date <= DATE '2026-12-31' - 90
"""
