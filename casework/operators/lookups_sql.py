"""Reference SQL (DuckDB dialect) for the pickers and the client search."""

# Leading/trailing Unicode white space plus U+FEFF, for DuckDB's regular expressions.
WS_EDGES = r"'^[\s\pZ\x{000B}\x{0085}\x{FEFF}]+|[\s\pZ\x{000B}\x{0085}\x{FEFF}]+$'"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, {WS_EDGES}, '', 'g')"


def fold(expr: str) -> str:
    """Case- and accent-folded text, the same folding the search applies."""
    out = f"strip_accents({expr})"
    out = f"translate({out}, 'łŁøØđĐħĦŧŦƀɨı', 'lLoOdDhHtTbii')"
    for letter, expansion in [("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"), ("ß", "ss")]:
        out = f"replace({out}, '{letter}', '{expansion}')"
    return f"lower({out})"


def ci_ai_key(expr: str) -> str:
    """Sort key comparing like a primary-strength Unicode collation: case, accents and the
    kind of space do not matter, and U+FEFF is ignored."""
    spaces = f"regexp_replace({expr}, '[\\pZ\\x{{0085}}]', ' ', 'g')"
    return fold(f"regexp_replace({spaces}, '\\x{{FEFF}}', '', 'g')")


ACTIVE_PROGRAMS = """
SELECT program_id, program_name,
       CASE WHEN program_name IS NULL OR program_name = '' THEN 'Program ' || program_id ELSE program_name END AS label
FROM programs WHERE is_active
ORDER BY program_name COLLATE nocase.noaccent NULLS FIRST, program_id
"""

ACTIVE_STAFF = """
SELECT staff_id, full_name,
       CASE WHEN full_name IS NULL OR full_name = '' THEN 'Staff ' || staff_id ELSE full_name END AS label
FROM staff WHERE is_active
ORDER BY full_name COLLATE nocase.noaccent NULLS FIRST, staff_id
"""

LIST_SERVICES = f"""
SELECT service_id, service_type FROM service_catalog
ORDER BY {ci_ai_key('service_type')} NULLS FIRST, service_id
"""

DISTINCT_SERVICE_TYPES = f"""
WITH labelled AS (
  SELECT service_id, {trim_ws('service_type')} AS label FROM service_catalog),
ranked AS (
  SELECT service_id, label, lower(label) AS k,
         ROW_NUMBER() OVER (PARTITION BY lower(label) ORDER BY service_id) AS rn
  FROM labelled WHERE label <> '')
SELECT service_id, label AS service_type FROM ranked WHERE rn = 1 ORDER BY k, service_id
"""

_LABEL = f"""CASE WHEN external_client_key IS NULL OR external_client_key = ''
      THEN {trim_ws("coalesce(last_name, '') || ', ' || coalesce(first_name, '')")}
      ELSE {trim_ws("coalesce(last_name, '') || ', ' || coalesce(first_name, '')")} || ' (' || external_client_key || ')'
 END"""


def _match(term_sql: str) -> str:
    pat = f"'%' || {fold(term_sql)} || '%'"
    return " OR ".join(f"coalesce({fold(c)} LIKE {pat} ESCAPE '\\', FALSE)"
                       for c in ("external_client_key", "first_name", "last_name"))


SEARCH_CLIENTS = f"""
SELECT client_id, external_client_key, first_name, last_name, {_LABEL} AS label
FROM client_profiles
WHERE is_active AND ({_match("'ar'")})
ORDER BY {ci_ai_key('last_name')} NULLS FIRST, {ci_ai_key('first_name')} NULLS FIRST, client_id
LIMIT 20
"""

SEARCH_CLIENTS_BATCH = f"""
WITH terms AS (
  SELECT DISTINCT {trim_ws("url_decode(replace(substr(path, 24), '+', '%2B'))")} AS term
  FROM api_requests WHERE starts_with(path, '/api/lookups/clients?q=')),
hits AS (
  SELECT t.term, c.client_id, c.external_client_key, c.first_name, c.last_name,
         ROW_NUMBER() OVER (PARTITION BY t.term ORDER BY {ci_ai_key('c.last_name')} NULLS FIRST,
                            {ci_ai_key('c.first_name')} NULLS FIRST, c.client_id) AS rank
  FROM terms t JOIN client_profiles c
    ON c.is_active AND ({_match('t.term')})
  WHERE t.term <> '')
SELECT term, CAST(rank AS INTEGER) AS rank, client_id, external_client_key, first_name, last_name,
       {_LABEL.replace('external_client_key', 'h.external_client_key').replace('last_name', 'h.last_name').replace('first_name', 'h.first_name')} AS label
FROM hits h WHERE rank <= 20
"""
