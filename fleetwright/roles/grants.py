"""Privileges for each role type, as DataFrames and as SQL statements."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    inline,
    lit,
    posexplode,
    printf,
    size,
    sort_array,
    struct,
    when,
)

from fleetwright.functions.columns import first_match, sorted_set
from fleetwright.functions.names import quote_identifier
from fleetwright.operators.joins import join_totals
from fleetwright.roles.requests import FILE, ROLE_KEY, parse_valid_requests

# Privileges by role type and scope. Scopes prefixed with "default_" apply to objects created later.
_READ_WRITE = ("SELECT", "INSERT", "UPDATE", "DELETE")
_REPORTING = {
    "database": ("CONNECT", "ZONECONFIG"),
    "tables": ("SELECT",),
    "default_sequences": ("SELECT",),
    "default_tables": ("SELECT", "ZONECONFIG"),
    "default_schemas": ("USAGE",),
    "default_types": ("USAGE",),
}
PRIVILEGES = {
    "readonly": {
        "database": ("CONNECT",),
        "tables": _READ_WRITE,
        "default_tables": ("CREATE", "DROP", *_READ_WRITE),
        "default_sequences": ("CREATE", "DROP", *_READ_WRITE),
        "default_types": ("USAGE",),
        "default_functions": ("EXECUTE",),
    },
    "dba": {
        "database": ("CREATE", "DROP", "CONNECT", "ZONECONFIG"),
        "tables": ("CREATE", "DROP", *_READ_WRITE),
        "default_sequences": ("ALL",),
        "default_tables": ("ALL",),
        "default_schemas": ("ALL",),
        "default_types": ("ALL",),
        "default_functions": ("EXECUTE",),
    },
    "app": {
        "database": ("CONNECT",),
        "tables": _READ_WRITE,
        "default_tables": ("CREATE", "DROP", *_READ_WRITE),
        "default_sequences": ("CREATE", "DROP", *_READ_WRITE, "USAGE"),
        "default_schemas": ("CREATE", "USAGE"),
        "default_types": ("USAGE",),
        "default_functions": ("EXECUTE",),
    },
    "ui": _REPORTING,
    "mode": _REPORTING,
    "analytics_exporter": _REPORTING,
}
ROLE_TYPES = tuple(PRIVILEGES)
SCOPES = tuple(PRIVILEGES["app"])

# CREATE ROLE options by role type. Planned statements never include passwords.
_OBSERVER_OPTIONS = (
    "LOGIN SQLLOGIN VIEWACTIVITY VIEWACTIVITYREDACTED NOCANCELQUERY NOCONTROLCHANGEFEED NOCONTROLJOB "
    "NOCREATEDB NOCREATELOGIN NOCREATEROLE NOMODIFYCLUSTERSETTING"
)
ROLE_OPTIONS = {
    "readonly": _OBSERVER_OPTIONS,
    "dba": _OBSERVER_OPTIONS,
    "app": "LOGIN SQLLOGIN NOCREATEDB NOCONTROLJOB VIEWACTIVITY CANCELQUERY VIEWACTIVITYREDACTED NOCONTROLCHANGEFEED",
    "ui": "LOGIN NOSQLLOGIN VIEWACTIVITYREDACTED",
    "mode": "LOGIN VIEWACTIVITYREDACTED",
    "analytics_exporter": "LOGIN SQLLOGIN CONTROLCHANGEFEED CONTROLJOB",
}


def is_known_type() -> Column:
    """Return whether the requested role type can be provisioned."""
    return col("role_type").isin(*ROLE_TYPES)


def aggregate_requested_privileges(role_files: DataFrame) -> DataFrame:
    """Aggregate the distinct requested privileges by service file, database, role and scope."""
    group_cols = [*FILE, "database_name", "role_name"]

    def build_scope_privileges(scope: str) -> Column:
        privilege_arrays = [
            when(
                array_contains("role_types", role_type), lit(list(scopes[scope]))
            ).otherwise(array())
            for role_type, scopes in PRIVILEGES.items()
            if scope in scopes
        ]
        privileges = sort_array(array_distinct(concat(*privilege_arrays)))
        return struct(
            lit(scope).alias("grant_scope"), privileges.alias("privilege_list")
        )

    return (
        parse_valid_requests(role_files.filter("is_service"))
        .filter(is_known_type())
        .groupBy(*group_cols)
        .agg(collect_set("role_type").alias("role_types"))
        .select(*group_cols, inline(array(*map(build_scope_privileges, SCOPES))))
        .filter(size("privilege_list") > 0)
    )


def build_grant_statements(roles: DataFrame) -> DataFrame:
    """Build the numbered SQL statements that create each role and grant its type's privileges."""
    role = quote_identifier("role_name")
    database = quote_identifier("database_name")
    templates = first_match(
        *[
            (col("role_type") == name, lit(_build_statement_templates(name, scopes)))
            for name, scopes in PRIVILEGES.items()
        ]
    )
    return roles.select("*", posexplode(templates).alias("index", "template")).select(
        *ROLE_KEY,
        (col("index") + 1).alias("statement_no"),
        "role_type",
        "database_name",
        printf("template", role, database).alias("sql_text"),
    )


def audit_stored_roles(db_roles: DataFrame, role_files: DataFrame) -> DataFrame:
    """Flag stored roles that are undeclared or declared as ``readonly``, a type that has write privileges."""
    join_keys = [*ROLE_KEY, "database_name"]
    declared = (
        parse_valid_requests(role_files)
        .groupBy(*join_keys)
        .agg(sorted_set("role_type").alias("declared_types"))
    )
    finding = first_match(
        (size("declared_types") == 0, "undeclared"),
        (array_contains("declared_types", "readonly"), "readonly_can_write"),
        otherwise="ok",
    )
    return join_totals(db_roles, join_keys, declared).select(
        *ROLE_KEY, "declared_types", finding.alias("finding")
    )


def _build_statement_templates(
    role_type: str, scopes: Mapping[str, tuple[str, ...]]
) -> list[str]:
    """Build SQL format strings that take the role as the first argument and the database as the second."""
    statements = [f"CREATE ROLE IF NOT EXISTS %1$s WITH {ROLE_OPTIONS[role_type]};"]
    for scope, privileges in scopes.items():
        grant = f"GRANT {', '.join(privileges)} ON"
        if scope == "database":
            statements.append(f"{grant} DATABASE %2$s TO %1$s;")
        elif scope == "tables":
            statements.append(f"USE %2$s; {grant} TABLE * TO %1$s;")
        else:
            object_type = scope.removeprefix("default_").upper()
            statements.append(
                f"USE %2$s; ALTER DEFAULT PRIVILEGES FOR ALL ROLES {grant} {object_type} TO %1$s;"
            )
    return statements
