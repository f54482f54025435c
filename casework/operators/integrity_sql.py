"""Reference SQL (DuckDB dialect) for the integrity checks."""

from casework.operators.lookups_sql import trim_ws

_GENDERS = "('Male', 'Female', 'Nonbinary', 'Other', 'Prefer not to say')"
_HOUSING = "('Unhoused', 'Shelter', 'Transitional', 'Permanent', 'Other')"
_ROLES = "('Case Manager', 'Peer Specialist', 'Clinician', 'Housing Specialist', 'Supervisor', 'Admin')"
_TYPES = ("('Case Management', 'Housing Navigation', 'Benefits Assistance', 'Crisis Intervention', "
          "'Medication Support', 'Employment Support', 'Life Skills', 'Referral')")


def _rule(table: str, key: str, column: str, rule: str, failed: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, '{rule}' AS rule "
            f"FROM {table} WHERE {failed}")


_RULES = [
    ("client_profiles", "client_id", "age", "not_null", "age IS NULL"),
    ("client_profiles", "client_id", "age", "range", "age NOT BETWEEN 18 AND 90"),
    ("client_profiles", "client_id", "gender", "not_null", "gender IS NULL"),
    ("client_profiles", "client_id", "gender", "domain", f"gender NOT IN {_GENDERS}"),
    ("client_profiles", "client_id", "housing_status", "not_null", "housing_status IS NULL"),
    ("client_profiles", "client_id", "housing_status", "domain", f"housing_status NOT IN {_HOUSING}"),
    ("client_profiles", "client_id", "enrollment_date", "not_null", "enrollment_date IS NULL"),
    ("staff", "staff_id", "role", "not_null", "role IS NULL"),
    ("staff", "staff_id", "role", "domain", f"role NOT IN {_ROLES}"),
    ("staff", "staff_id", "hire_date", "not_null", "hire_date IS NULL"),
    ("services", "service_id", "service_type", "not_null", "service_type IS NULL"),
    ("services", "service_id", "service_type", "domain", f"service_type NOT IN {_TYPES}"),
    ("services", "service_id", "service_date", "not_null", "service_date IS NULL"),
    ("services", "service_id", "duration_minutes", "not_null", "duration_minutes IS NULL"),
    ("services", "service_id", "duration_minutes", "range", "duration_minutes NOT BETWEEN 5 AND 480"),
    ("outcomes", "outcome_id", "client_id", "not_null", "client_id IS NULL"),
    ("outcomes", "outcome_id", "assessment_date", "not_null", "assessment_date IS NULL"),
    ("outcomes", "outcome_id", "outcome_score", "not_null", "outcome_score IS NULL"),
    ("outcomes", "outcome_id", "outcome_score", "range", "outcome_score NOT BETWEEN 0 AND 100"),
    ("outcomes", "outcome_id", "notes", "max_length", "length(notes) > 255"),
] + [("client_services", "client_service_id", c, "not_null", f"{c} IS NULL")
     for c in ("client_service_id", "client_id", "service_id", "staff_id")]

CHECK_COLUMNS = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(_rule(*r) for r in _RULES) + ")"


def _dups(table: str, cols: list[str]) -> str:
    values = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, {values} AS key_values, "
            f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {table} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")


CHECK_UNIQUE = "\nUNION ALL\n".join([
    _dups("client_profiles", ["client_id"]), _dups("staff", ["staff_id"]), _dups("services", ["service_id"]),
    _dups("outcomes", ["outcome_id"]), _dups("client_services", ["client_service_id"]),
    _dups("client_services", ["client_id", "service_id", "staff_id"])])


def _dangling(child: str, key: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{child}' AS child_table, c.{key} AS child_id, '{fk}' AS fk_column, c.{fk} AS missing_id "
            f"FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})")


CHECK_REFERENCES = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join([
    _dangling("outcomes", "outcome_id", "client_id", "client_profiles", "client_id"),
    _dangling("client_services", "client_service_id", "client_id", "client_profiles", "client_id"),
    _dangling("client_services", "client_service_id", "service_id", "services", "service_id"),
    _dangling("client_services", "client_service_id", "staff_id", "staff", "staff_id")]) + ")"

CHECK_CONTACT_REFERENCES = "SELECT DISTINCT child_id AS client_service_id, fk_column, missing_id FROM (" + \
    "\nUNION ALL\n".join([
        _dangling("service_contacts", "client_service_id", "client_id", "client_profiles", "client_id"),
        _dangling("service_contacts", "client_service_id", "program_id", "programs", "program_id"),
        _dangling("service_contacts", "client_service_id", "service_id", "service_catalog", "service_id"),
        _dangling("service_contacts", "client_service_id", "staff_id", "staff", "staff_id")]) + ")"

CLIENT_KEY_CONFLICTS = f"""
SELECT upper({trim_ws('external_client_key')}) AS key_norm, CAST(COUNT(*) AS BIGINT) AS n_clients,
       list_sort(list(client_id)) AS client_ids
FROM client_profiles
WHERE external_client_key IS NOT NULL AND {trim_ws('external_client_key')} <> ''
GROUP BY 1 HAVING COUNT(*) >= 2 ORDER BY 1
"""

INTEGRITY_AUDIT = f"""
SELECT DISTINCT * FROM (
  SELECT 'column' AS kind, table_name, column_name, row_id, rule AS detail FROM ({CHECK_COLUMNS})
  UNION ALL
  SELECT 'unique', table_name, key_columns, CAST(NULL AS BIGINT), key_values FROM ({CHECK_UNIQUE})
  UNION ALL
  SELECT 'reference', child_table, fk_column, child_id, CAST(missing_id AS VARCHAR) FROM ({CHECK_REFERENCES}))
"""

DUPLICATE_CONTACT_SUBMISSIONS = """
WITH g AS (
  SELECT client_id, program_id, service_id, service_date, duration_minutes, MIN(client_service_id) AS repeat_of
  FROM service_contacts GROUP BY ALL HAVING COUNT(*) > 1)
SELECT c.client_service_id, g.repeat_of, c.client_id, c.program_id, c.service_id, c.service_date, c.duration_minutes
FROM service_contacts c JOIN g
  ON c.client_id IS NOT DISTINCT FROM g.client_id AND c.program_id IS NOT DISTINCT FROM g.program_id
 AND c.service_id IS NOT DISTINCT FROM g.service_id AND c.service_date IS NOT DISTINCT FROM g.service_date
 AND c.duration_minutes IS NOT DISTINCT FROM g.duration_minutes
WHERE c.client_service_id > g.repeat_of
"""
