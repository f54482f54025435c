"""Reference SQL (DuckDB dialect) for contacts as sessions of the reporting model."""

from casework.operators.lookups_sql import trim_ws
from casework.sources.tables import SERVICE_TYPES

_TYPES = ", ".join(f"('{name}')" for name in SERVICE_TYPES)

BUILD_REPORTING_MODEL = f"""
WITH c AS (
  SELECT c.*, d.name, CASE
    WHEN d.name IS NULL THEN 'the service has no declared session type'
    WHEN duration_minutes NOT BETWEEN 5 AND 480 THEN 'the duration is not 5 to 480 minutes'
    WHEN client_id NOT IN (SELECT client_id FROM client_profiles) THEN 'unknown client_id'
    WHEN staff_id IS NULL OR staff_id NOT IN (SELECT staff_id FROM staff) THEN 'no known staff member' END AS reason
  FROM service_contacts c LEFT JOIN service_catalog s USING (service_id)
  LEFT JOIN (VALUES {_TYPES}) d(name) ON lower({trim_ws('s.service_type')}) = lower(d.name))
SELECT client_service_id, if(reason IS NULL, 'loaded', 'rejected') AS status, reason, if(reason IS NULL, client_service_id, NULL) AS session_id,
       if(reason IS NULL, client_id, NULL) AS client_id, if(reason IS NULL, staff_id, NULL) AS staff_id, if(reason IS NULL, name, NULL) AS service_type,
       if(reason IS NULL, service_date, NULL) AS service_date, if(reason IS NULL, duration_minutes, NULL) AS duration_minutes
FROM c
"""
