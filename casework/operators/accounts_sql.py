"""Reference SQL (DuckDB dialect) for the account and access jobs."""

from casework.operators.lookups_sql import trim_ws

_ROLES = """
roles_of AS (
  SELECT ur.user_id, list_sort(list(DISTINCT r.role_name)) AS roles
  FROM app_user_roles ur JOIN app_roles r ON r.role_id = ur.role_id GROUP BY ur.user_id)
"""

USERS_WITH_ROLES = f"""
WITH {_ROLES}
SELECT u.user_id, u.email, u.full_name, u.is_active, u.last_login_at,
       coalesce(ro.roles, []::VARCHAR[]) AS roles
FROM app_users u LEFT JOIN roles_of ro ON ro.user_id = u.user_id
"""

# The access policy: resource and permitted role names (NULL: any signed-in user).
_POLICY = """
policy(resource, permitted) AS (VALUES
  ('org_monthly', ['Executive', 'Admin']), ('staff_caseload', ['Executive', 'Admin']),
  ('program_monthly', ['ProgramDirector', 'Executive', 'Admin']),
  ('update_client', ['Staff', 'Admin']), ('add_service', ['Staff', 'Admin']),
  ('lookups', NULL), ('create_client', NULL))
"""

ACCESS_MATRIX = f"""
WITH {_ROLES}, {_POLICY}
SELECT u.user_id, p.resource,
       coalesce(u.is_active AND (p.permitted IS NULL OR len(list_intersect(coalesce(ro.roles, []), p.permitted)) > 0),
                FALSE) AS allowed
FROM app_users u CROSS JOIN policy p LEFT JOIN roles_of ro ON ro.user_id = u.user_id
"""

REQUEST_ACCESS_AUDIT = f"""
WITH {_ROLES}, {_POLICY},
calls AS (
  SELECT DISTINCT request_id, user_id,
    CASE WHEN method = 'GET' AND path = '/api/kpi/org-monthly' THEN 'org_monthly'
         WHEN method = 'GET' AND path = '/api/kpi/staff-caseload' THEN 'staff_caseload'
         WHEN method = 'GET' AND path = '/api/kpi/program-monthly' THEN 'program_monthly'
         WHEN method = 'POST' AND path = '/api/data/add-service' THEN 'add_service'
         WHEN method = 'PUT' AND starts_with(path, '/api/data/clients/') THEN 'update_client' END AS resource
  FROM api_requests)
SELECT c.request_id, c.user_id, c.resource,
       coalesce(u.user_id IS NOT NULL AND u.is_active
                AND len(list_intersect(coalesce(ro.roles, []), p.permitted)) > 0, FALSE) AS allowed
FROM calls c JOIN policy p ON p.resource = c.resource
LEFT JOIN app_users u ON u.user_id = c.user_id
LEFT JOIN roles_of ro ON ro.user_id = c.user_id
"""

DUPLICATE_EMAILS = f"""
SELECT lower({trim_ws('email')}) AS email_key, CAST(COUNT(*) AS BIGINT) AS n_users,
       list_sort(list(user_id)) AS user_ids
FROM app_users GROUP BY 1 HAVING COUNT(*) >= 2 ORDER BY 1
"""

APPLY_LAST_LOGIN = """
WITH latest AS (
  SELECT user_id, max(received_at) AS t FROM api_requests
  WHERE method = 'POST' AND path = '/api/auth/login' AND user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.email, u.full_name, u.is_active,
       CASE WHEN u.is_active AND l.t IS NOT NULL THEN greatest(coalesce(u.last_login_at, l.t), l.t)
            ELSE u.last_login_at END AS last_login_at
FROM app_users u LEFT JOIN latest l ON l.user_id = u.user_id
"""
