"""Declared table specifications and the Parquet table scan.

Each table is read under its declared schema, never an inferred one, so a
column that drifts in a file surfaces as an error instead of a silent change of
type.  The specs also carry the declared rules that the integrity jobs check:
required columns, allowed values, inclusive ranges, text length limits, unique
keys and foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casework.session import table_path

# Declared value lists of the reporting model, in their declared (sort) order.
GENDERS = ["Male", "Female", "Nonbinary", "Other", "Prefer not to say"]
HOUSING_STATUSES = ["Unhoused", "Shelter", "Transitional", "Permanent", "Other"]
STAFF_ROLES = ["Case Manager", "Peer Specialist", "Clinician", "Housing Specialist",
               "Supervisor", "Admin"]
SERVICE_TYPES = ["Case Management", "Housing Navigation", "Benefits Assistance",
                 "Crisis Intervention", "Medication Support", "Employment Support",
                 "Life Skills", "Referral"]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    domains: dict[str, list[str]] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    month_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "date": T.DateType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def _schema(ddl: str) -> T.StructType:
    """A nullable StructType from ``name type, ...`` text."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


CLIENT_PROFILES = TableSpec(
    "client_profiles",
    _schema("client_id bigint, external_client_key string, first_name string, last_name string, "
            "dob date, age int, gender string, housing_status string, enrollment_date date, "
            "is_active boolean"),
    key=("client_id",),
    not_null=("age", "gender", "housing_status", "enrollment_date"),
    domains={"gender": GENDERS, "housing_status": HOUSING_STATUSES},
    ranges={"age": (18, 90)},
)
STAFF = TableSpec(
    "staff",
    _schema("staff_id bigint, full_name string, role string, hire_date date, is_active boolean"),
    key=("staff_id",),
    not_null=("role", "hire_date"),
    domains={"role": STAFF_ROLES},
)
SERVICES = TableSpec(
    "services",
    _schema("service_id bigint, service_type string, service_date date, duration_minutes int"),
    key=("service_id",),
    not_null=("service_type", "service_date", "duration_minutes"),
    domains={"service_type": SERVICE_TYPES},
    ranges={"duration_minutes": (5, 480)},
    month_column="service_date",
)
OUTCOMES = TableSpec(
    "outcomes",
    _schema("outcome_id bigint, client_id bigint, assessment_date date, outcome_score int, "
            "notes string"),
    key=("outcome_id",),
    not_null=("client_id", "assessment_date", "outcome_score"),
    ranges={"outcome_score": (0, 100)},
    max_lengths={"notes": 255},
    foreign_keys=(ForeignKey("client_id", "client_profiles", "client_id"),),
    month_column="assessment_date",
)
CLIENT_SERVICES = TableSpec(
    "client_services",
    _schema("client_service_id bigint, client_id bigint, service_id bigint, staff_id bigint"),
    key=("client_service_id",),
    not_null=("client_service_id", "client_id", "service_id", "staff_id"),
    unique=(("client_id", "service_id", "staff_id"),),
    foreign_keys=(ForeignKey("client_id", "client_profiles", "client_id"),
                  ForeignKey("service_id", "services", "service_id"),
                  ForeignKey("staff_id", "staff", "staff_id")),
)
PROGRAMS = TableSpec(
    "programs", _schema("program_id bigint, program_name string, is_active boolean"),
    key=("program_id",))
SERVICE_CATALOG = TableSpec(
    "service_catalog", _schema("service_id bigint, service_type string"), key=("service_id",))
SERVICE_CONTACTS = TableSpec(
    "service_contacts",
    _schema("client_service_id bigint, client_id bigint, program_id bigint, staff_id bigint, "
            "service_id bigint, service_date date, duration_minutes int, notes_ref string, "
            "service_mode string"),
    key=("client_service_id",),
    foreign_keys=(ForeignKey("client_id", "client_profiles", "client_id"),
                  ForeignKey("program_id", "programs", "program_id"),
                  ForeignKey("service_id", "service_catalog", "service_id"),
                  ForeignKey("staff_id", "staff", "staff_id")),
    month_column="service_date",
)
CONTACT_RECEIPTS = TableSpec(
    "contact_receipts", _schema("client_service_id bigint, recorded_at timestamp"), key=("client_service_id",))
APP_USERS = TableSpec(
    "app_users",
    _schema("user_id bigint, email string, full_name string, is_active boolean, "
            "last_login_at timestamp"),
    key=("user_id",))
APP_ROLES = TableSpec("app_roles", _schema("role_id bigint, role_name string"), key=("role_id",))
APP_USER_ROLES = TableSpec("app_user_roles", _schema("user_id bigint, role_id bigint"),
                           key=("user_id", "role_id"))
API_REQUESTS = TableSpec(
    "api_requests",
    _schema("request_id bigint, received_at timestamp, method string, path string, "
            "user_id bigint, body string"),
    key=("request_id",))

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    CLIENT_PROFILES, STAFF, SERVICES, OUTCOMES, CLIENT_SERVICES, PROGRAMS, SERVICE_CATALOG,
    SERVICE_CONTACTS, CONTACT_RECEIPTS, APP_USERS, APP_ROLES, APP_USER_ROLES, API_REQUESTS)}

# The reporting model, parents before children.
REPORTING_TABLES = ["client_profiles", "staff", "services", "outcomes", "client_services"]


def scan_table(spark: SparkSession, path: str, spec: TableSpec | str) -> DataFrame:
    """Read one Parquet table under its declared schema (column names and types)."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    return spark.read.schema(spec.schema).parquet(path)


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return scan_table(spark, table_path(source_dir, name), SPECS[name])


def load_many(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load(spark, source_dir, n) for n in names}
