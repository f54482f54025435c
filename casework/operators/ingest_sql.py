"""Reference SQL (DuckDB dialect) for the contact ingest and key assignment."""

from casework.operators.lookups_sql import trim_ws


def _int(f: str) -> str:
    s = f"json_extract_string(body, '$.{f}')"
    return (f"(CASE WHEN json_type(body, '$.{f}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN json_type(body, '$.{f}') = 'VARCHAR' AND regexp_full_match({trim_ws(s)}, '[0-9]+') "
            f"THEN TRY_CAST({trim_ws(s)} AS BIGINT) END)")


def _str(f: str) -> str:
    return f"(CASE WHEN json_type(body, '$.{f}') = 'VARCHAR' THEN json_extract_string(body, '$.{f}') END)"


_BLANK_STAFF = (f"(json_type(body, '$.staff_id') IS NULL OR json_type(body, '$.staff_id') = 'NULL' OR "
                f"(json_type(body, '$.staff_id') = 'VARCHAR' AND {trim_ws(_str('staff_id'))} = ''))")

APPEND_CONTACTS = f"""
WITH r AS (
  SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/data/add-service'),
o AS (
  SELECT request_id, CASE WHEN coalesce(json_valid(body), FALSE) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM r),
p AS (
  SELECT request_id, body IS NOT NULL AS obj,
         nullif({_int('client_id')}, 0) AS client_id, nullif({_int('program_id')}, 0) AS program_id,
         nullif({_int('service_id')}, 0) AS service_id,
         CASE WHEN {_BLANK_STAFF} THEN NULL ELSE nullif({_int('staff_id')}, 0) END AS staff_id,
         body IS NOT NULL AND NOT {_BLANK_STAFF} AND {_int('staff_id')} IS NULL AS staff_bad,
         CASE WHEN regexp_full_match({_str('service_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_str('service_date')} AS DATE) END AS service_date,
         TRY_CAST(nullif({_int('duration_minutes')}, 0) AS INTEGER) AS duration_minutes,
         nullif({_str('notes_ref')}, '') AS notes_ref, nullif({_str('service_mode')}, '') AS service_mode
  FROM o),
v AS (
  SELECT *, CASE
    WHEN NOT obj THEN 'body is not a JSON object'
    WHEN client_id IS NULL THEN 'client_id is missing or not an integer'
    WHEN program_id IS NULL THEN 'program_id is missing or not an integer'
    WHEN service_id IS NULL THEN 'service_id is missing or not an integer'
    WHEN service_date IS NULL THEN 'service_date is missing or not a yyyy-MM-dd date'
    WHEN duration_minutes IS NULL THEN 'duration_minutes is missing or not an integer'
    WHEN duration_minutes < 1 THEN 'duration_minutes must be at least 1'
    WHEN staff_bad THEN 'staff_id is not an integer' END AS reason
  FROM p)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN client_id END AS client_id,
       CASE WHEN reason IS NULL THEN program_id END AS program_id,
       CASE WHEN reason IS NULL THEN staff_id END AS staff_id,
       CASE WHEN reason IS NULL THEN service_id END AS service_id,
       CASE WHEN reason IS NULL THEN service_date END AS service_date,
       CASE WHEN reason IS NULL THEN duration_minutes END AS duration_minutes,
       CASE WHEN reason IS NULL THEN notes_ref END AS notes_ref,
       CASE WHEN reason IS NULL THEN service_mode END AS service_mode
FROM v
"""

ASSIGN_IDS = """
SELECT request_id,
       (SELECT coalesce(max(client_service_id), 0) FROM service_contacts)
         + ROW_NUMBER() OVER (ORDER BY request_id) AS client_service_id
FROM (SELECT DISTINCT request_id FROM api_requests WHERE method = 'POST' AND path = '/api/data/add-service')
"""


def _cstr(f: str) -> str:
    """A JSON string field trimmed of Unicode white space; NULL when absent, not a string or empty."""
    return f"nullif({trim_ws(_str(f))}, '')"


_OBJECT_BODY = ("CASE WHEN coalesce(json_valid(body), FALSE) AND json_type(body) = 'OBJECT' "
                "THEN body END AS body")
_ISO = "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"
_CLIENT_FIELDS = ["external_client_key", "first_name", "last_name", "gender", "housing_status"]
_PARSED_CLIENT = (", ".join(f"{_cstr(f)} AS {f}" for f in _CLIENT_FIELDS) + f", {_cstr('dob')} AS dob_text")

APPEND_CLIENTS = f"""
WITH r AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/data/clients'),
o AS (SELECT request_id, {_OBJECT_BODY} FROM r),
p AS (SELECT request_id, body IS NOT NULL AS obj, {_PARSED_CLIENT} FROM o),
v AS (
  SELECT *, {_ISO.format(t='dob_text')} AS dob FROM p),
w AS (
  SELECT *, CASE WHEN NOT obj THEN 'body is not a JSON object'
                 WHEN first_name IS NULL THEN 'first_name is required'
                 WHEN last_name IS NULL THEN 'last_name is required'
                 WHEN dob_text IS NOT NULL AND dob IS NULL THEN 'dob is not a yyyy-MM-dd date' END AS reason
  FROM v),
n AS (
  SELECT *, CASE WHEN reason IS NULL THEN
           (SELECT coalesce(max(client_id), 0) FROM client_profiles)
           + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS client_id
  FROM w)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, client_id,
       CASE WHEN reason IS NULL THEN external_client_key END AS external_client_key,
       CASE WHEN reason IS NULL THEN first_name END AS first_name,
       CASE WHEN reason IS NULL THEN last_name END AS last_name,
       CASE WHEN reason IS NULL THEN dob END AS dob,
       CASE WHEN reason IS NULL THEN gender END AS gender,
       CASE WHEN reason IS NULL THEN housing_status END AS housing_status,
       CASE WHEN reason IS NULL THEN TRUE END AS is_active
FROM n
"""

# Valid edit requests, as the last of several common table expressions: ok.
VALID_UPDATES = f"""
r AS (
  SELECT DISTINCT request_id, path, body, received_at, user_id FROM api_requests
  WHERE method = 'PUT' AND starts_with(path, '/api/data/clients/')),
o AS (SELECT request_id, received_at, user_id, regexp_extract(path, '[^/]*$') AS target, {_OBJECT_BODY} FROM r),
p AS (
  SELECT request_id, received_at, user_id, body IS NOT NULL AS obj,
         CASE WHEN regexp_full_match(target, '[0-9]+') AND TRY_CAST(target AS BIGINT) > 0
              THEN TRY_CAST(target AS BIGINT) END AS client_id, {_PARSED_CLIENT}
  FROM o),
v AS (SELECT *, {_ISO.format(t='dob_text')} AS dob FROM p),
ok AS (
  SELECT v.* FROM v WHERE v.client_id IN (SELECT client_id FROM client_profiles)
    AND obj AND external_client_key IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND NOT (dob_text IS NOT NULL AND dob IS NULL))"""

UPDATE_CLIENTS = f"""
WITH {VALID_UPDATES},
latest AS (SELECT * FROM ok QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY request_id DESC) = 1)
SELECT c.client_id,
       CASE WHEN l.client_id IS NULL THEN c.external_client_key ELSE l.external_client_key END AS external_client_key,
       CASE WHEN l.client_id IS NULL THEN c.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.client_id IS NULL THEN c.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.client_id IS NULL THEN c.dob ELSE l.dob END AS dob,
       CASE WHEN l.client_id IS NULL THEN c.gender ELSE l.gender END AS gender,
       CASE WHEN l.client_id IS NULL THEN c.housing_status ELSE l.housing_status END AS housing_status,
       c.age, c.enrollment_date, c.is_active
FROM client_profiles c LEFT JOIN latest l ON l.client_id = c.client_id
"""

RECORD_CONTACTS = f"""
WITH a AS ({APPEND_CONTACTS}),
chk AS (
  SELECT a.*, CASE
    WHEN a.reason IS NOT NULL THEN a.reason
    WHEN NOT EXISTS (SELECT 1 FROM client_profiles c WHERE c.client_id = a.client_id) THEN 'unknown client_id'
    WHEN NOT EXISTS (SELECT 1 FROM programs p WHERE p.program_id = a.program_id) THEN 'unknown program_id'
    WHEN NOT EXISTS (SELECT 1 FROM service_catalog s WHERE s.service_id = a.service_id) THEN 'unknown service_id'
    WHEN a.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff st WHERE st.staff_id = a.staff_id)
      THEN 'unknown staff_id' END AS why
  FROM a),
n AS (
  SELECT *, CASE WHEN why IS NULL THEN (SELECT coalesce(max(client_service_id), 0) FROM service_contacts)
                 + ROW_NUMBER() OVER (PARTITION BY why IS NULL ORDER BY request_id) END AS client_service_id
  FROM chk)
SELECT request_id, CASE WHEN why IS NULL THEN 'accepted' ELSE 'rejected' END AS status, why AS reason,
       client_service_id,
       CASE WHEN why IS NULL THEN client_id END AS client_id,
       CASE WHEN why IS NULL THEN program_id END AS program_id,
       CASE WHEN why IS NULL THEN staff_id END AS staff_id,
       CASE WHEN why IS NULL THEN service_id END AS service_id,
       CASE WHEN why IS NULL THEN service_date END AS service_date,
       CASE WHEN why IS NULL THEN duration_minutes END AS duration_minutes,
       CASE WHEN why IS NULL THEN notes_ref END AS notes_ref,
       CASE WHEN why IS NULL THEN service_mode END AS service_mode
FROM n
"""

PROVISION_USERS = f"""
WITH r AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/auth/register'),
o AS (SELECT request_id, {_OBJECT_BODY} FROM r),
p AS (SELECT request_id, body IS NOT NULL AS obj, {_cstr('email')} AS email, {_cstr('full_name')} AS full_name
      FROM o),
k AS (SELECT *, lower(email) AS ekey,
             EXISTS (SELECT 1 FROM app_users u WHERE lower({trim_ws('u.email')}) = lower(p.email)) AS taken
      FROM p),
f AS (SELECT ekey, MIN(request_id) AS first_id FROM k
      WHERE obj AND email IS NOT NULL AND full_name IS NOT NULL AND NOT taken GROUP BY ekey),
v AS (
  SELECT k.*, CASE WHEN NOT obj THEN 'body is not a JSON object'
                   WHEN email IS NULL THEN 'email is required'
                   WHEN full_name IS NULL THEN 'full_name is required'
                   WHEN taken THEN 'email already registered'
                   WHEN f.first_id IS NULL OR f.first_id <> k.request_id THEN 'email repeats an earlier registration'
              END AS reason
  FROM k LEFT JOIN f ON f.ekey = k.ekey),
n AS (
  SELECT *, CASE WHEN reason IS NULL THEN (SELECT coalesce(max(user_id), 0) FROM app_users)
                 + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS user_id
  FROM v)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, user_id,
       CASE WHEN reason IS NULL THEN email END AS email, CASE WHEN reason IS NULL THEN full_name END AS full_name,
       CASE WHEN reason IS NULL THEN 'Staff' END AS role_name
FROM n
"""


def _typed(f: str, kind: str) -> str:
    if kind == "long":
        return (f"CASE WHEN body IS NOT NULL AND json_type(body, '$.{f}') IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract_string(body, '$.{f}') AS BIGINT) END AS {f}")
    return f"CASE WHEN body IS NOT NULL THEN {_str(f)} END AS {f}"


JSON_RECORDS = f"""
WITH r AS (SELECT DISTINCT request_id, body FROM api_requests WHERE method = 'POST' AND path = '/api/data/add-service'),
o AS (SELECT request_id, {_OBJECT_BODY} FROM r)
SELECT request_id, {_typed('client_id', 'long')}, {_typed('program_id', 'long')}, {_typed('service_id', 'long')},
       {_typed('staff_id', 'long')}, {_typed('duration_minutes', 'long')}, {_typed('service_date', 'string')},
       {_typed('service_mode', 'string')}, {_typed('notes_ref', 'string')}, body IS NULL AS malformed
FROM o
"""

SCAN_TABLE = """
SELECT client_service_id, client_id, program_id, staff_id, service_id, service_date, duration_minutes, notes_ref,
       service_mode
FROM service_contacts
"""

CLIENT_INTAKE = f"""
WITH created AS (SELECT * FROM ({APPEND_CLIENTS}) WHERE status = 'accepted'),
base AS (
  SELECT client_id, external_client_key, first_name, last_name, dob, gender, housing_status, age, enrollment_date,
         is_active, CAST(NULL AS BIGINT) AS since
  FROM client_profiles
  UNION ALL
  SELECT client_id, external_client_key, first_name, last_name, dob, gender, housing_status, CAST(NULL AS INTEGER),
         CAST(NULL AS DATE), TRUE, request_id
  FROM created),
r AS (
  SELECT DISTINCT request_id, path, body FROM api_requests
  WHERE method = 'PUT' AND starts_with(path, '/api/data/clients/')),
o AS (SELECT request_id, regexp_extract(path, '[^/]*$') AS target, {_OBJECT_BODY} FROM r),
p AS (
  SELECT request_id, body IS NOT NULL AS obj,
         CASE WHEN regexp_full_match(target, '[0-9]+') AND TRY_CAST(target AS BIGINT) > 0
              THEN TRY_CAST(target AS BIGINT) END AS client_id, {_PARSED_CLIENT}
  FROM o),
v AS (SELECT *, {_ISO.format(t='dob_text')} AS dob FROM p),
ok AS (
  SELECT v.* FROM v JOIN base b ON b.client_id = v.client_id AND (b.since IS NULL OR b.since < v.request_id)
  WHERE v.obj AND v.external_client_key IS NOT NULL AND v.first_name IS NOT NULL AND v.last_name IS NOT NULL
    AND NOT (v.dob_text IS NOT NULL AND v.dob IS NULL)),
latest AS (SELECT * FROM ok QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY request_id DESC) = 1)
SELECT b.client_id,
       CASE WHEN l.client_id IS NULL THEN b.external_client_key ELSE l.external_client_key END AS external_client_key,
       CASE WHEN l.client_id IS NULL THEN b.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.client_id IS NULL THEN b.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.client_id IS NULL THEN b.dob ELSE l.dob END AS dob,
       CASE WHEN l.client_id IS NULL THEN b.gender ELSE l.gender END AS gender,
       CASE WHEN l.client_id IS NULL THEN b.housing_status ELSE l.housing_status END AS housing_status,
       b.age, b.enrollment_date, b.is_active
FROM base b LEFT JOIN latest l ON l.client_id = b.client_id
"""
