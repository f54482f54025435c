"""Reference SQL (DuckDB dialect) for tables without personal details."""

from casework.operators.lookups_sql import trim_ws
from casework.sources.tables import GENDERS, HOUSING_STATUSES

ANONYMISE_PAST_CLIENTS = """
WITH d AS (
  SELECT client_id, enrollment_date AS day FROM client_profiles
  UNION ALL SELECT client_id, service_date FROM service_contacts
  UNION ALL SELECT client_id, assessment_date FROM outcomes
  UNION ALL SELECT client_id, service_date FROM client_services JOIN services USING (service_id)),
p AS (
  SELECT client_id, (SELECT MAX(day) FROM d WHERE d.client_id = c.client_id) AS last_date FROM client_profiles c WHERE NOT is_active)
SELECT client_id, last_date,
       (SELECT COUNT(notes) FROM outcomes o WHERE o.client_id = p.client_id)
       + (SELECT COUNT(notes_ref) FROM service_contacts s WHERE s.client_id = p.client_id) AS cleared_notes,
       (SELECT COUNT(DISTINCT request_id) FROM api_requests r WHERE method = 'PUT' AND starts_with(path, '/api/data/clients/')
        AND body IS NOT NULL AND TRY_CAST(regexp_extract(path, '[^/]*$') AS BIGINT) = p.client_id) AS cleared_requests
FROM p WHERE last_date IS NULL OR last_date < DATE '2026-01-01'
"""


def _listed(column: str, values: list[str]) -> str:
    found = " ".join(f"WHEN '{value.lower()}' THEN '{value}'" for value in values)
    return f"CASE lower({trim_ws(column)}) {found} ELSE 'unknown' END"


RESEARCH_RELEASE = f"""
WITH t AS (
  SELECT client_id, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 44 THEN '25-44' WHEN age BETWEEN 45 AND 64 THEN '45-64'
                         WHEN age BETWEEN 65 AND 90 THEN '65-90' ELSE 'unknown' END AS age_band,
         {_listed('gender', GENDERS)} AS gender, {_listed('housing_status', HOUSING_STATUSES)} AS housing_status FROM client_profiles),
a AS (SELECT * REPLACE (if(n < 10, '*', age_band) AS age_band) FROM (SELECT *, COUNT(*) OVER (PARTITION BY age_band, gender, housing_status) AS n FROM t)),
b AS (SELECT * REPLACE (if(m < 10, '*', gender) AS gender) FROM (SELECT *, COUNT(*) OVER (PARTITION BY age_band, gender, housing_status) AS m FROM a)),
c AS (SELECT * REPLACE (if(l < 10, '*', housing_status) AS housing_status)
      FROM (SELECT *, COUNT(*) OVER (PARTITION BY age_band, gender, housing_status) AS l FROM b)),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY age_band, gender, housing_status) AS k FROM c)
SELECT age_band, gender, housing_status, (SELECT COUNT(*) FROM client_services s WHERE s.client_id = r.client_id) AS total_services,
       (SELECT arg_min(outcome_score, row(assessment_date, outcome_id)) FROM outcomes o WHERE o.client_id = r.client_id) AS first_score,
       (SELECT arg_max(outcome_score, row(assessment_date, outcome_id)) FROM outcomes o WHERE o.client_id = r.client_id) AS latest_score
FROM r WHERE k >= 10
"""
