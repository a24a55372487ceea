"""Role provisioning job: evaluate requests, record new roles and plan their grants."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fleetwright.functions.columns import first_match
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators.joins import with_group_minimum
from fleetwright.roles.certificates import summarize_certificates
from fleetwright.roles.grants import build_grant_statements, is_known_type
from fleetwright.roles.requests import FILE, REQUEST_PARTS, ROLE_KEY, role_requests
from fleetwright.session import run_in_parallel, materialize
from fleetwright.sinks.tables import Store, TableSpec

REQUEST_KEY = [*FILE, "line_no"]

ROLES = TableSpec("roles/roles", key=ROLE_KEY)
PLANNED_GRANTS = TableSpec("roles/planned_grants", key=[*ROLE_KEY, "statement_no"])
REJECTED_REQUESTS = TableSpec("quarantine/role_requests", key=[*REQUEST_KEY, "outcome"])


def evaluate_requests(requests: DataFrame, stored_roles: DataFrame) -> DataFrame:
    """Add the ``outcome`` each request would have if requests were processed sequentially.

    Requests are ordered with service files first, then by bucket, file and line. No sequential pass is
    needed: a role's owner is its stored row or, failing that, its first request of a known type, and
    every other request is compared with that owner.
    """
    sort_key = struct(
        when(col("is_service"), 1).when(~col("is_service"), 2).otherwise(0),
        *REQUEST_KEY
    )
    is_stored = col("line_no").isNull()
    candidates = requests.unionByName(
        stored_roles.select(*ROLE_KEY, "database_name"), allowMissingColumns=True
    )
    owner_candidate = when(
        is_stored | is_known_type(), struct(sort_key.alias("turn"), "database_name")
    )
    has_prior_owner = col("owner.turn") < sort_key
    outcome = first_match(
        (col("cluster_name").isNull(), "bad_name"),
        (col("role_name").isNull(), "malformed"),
        (
            has_prior_owner & (col("owner.database_name") == col("database_name")),
            "exists",
        ),
        (~is_known_type(), "unknown_type"),
        (has_prior_owner, "conflict"),
        otherwise="created",
    )
    with_owner = with_group_minimum(
        candidates, ROLE_KEY, REQUEST_KEY, owner_candidate, "owner"
    )
    return with_owner.filter(~is_stored).select(
        *requests.columns, outcome.alias("outcome")
    )


def created(decisions: DataFrame) -> DataFrame:
    """Return the requests that create a new role."""
    return decisions.filter(col("outcome") == "created")


def provision_roles(
    store: Store,
    role_files: DataFrame,
    db_roles: DataFrame,
    api_pages: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Process the requests in ``role_files`` and return each with its outcome.

    ``db_roles`` holds externally recorded roles, which are inserted into the roles table. New roles are
    written last, so retrying an interrupted run produces the same outcomes.
    """
    roles_table = store[ROLES]
    roles_table.insert(db_roles)
    decisions = materialize(
        evaluate_requests(role_requests(role_files), roles_table.read())
    )
    rejected = decisions.filter(~col("outcome").isin("created", "exists"))
    certificate_paths = summarize_certificates(api_pages).select(
        *ROLE_KEY, "certificate_path"
    )
    new_roles = (
        created(decisions)
        .join(certificate_paths, ROLE_KEY, "left")
        .withColumns(
            {
                "certificate_path": when(
                    col("role_type") == "readonly", col("certificate_path")
                ),
                "created_at": timestamp_literal(as_of),
                "updated_at": timestamp_literal(as_of),
            }
        )
    )
    run_in_parallel(
        store.spark,
        lambda: store[REJECTED_REQUESTS].insert(rejected),
        lambda: store[PLANNED_GRANTS].insert(
            build_grant_statements(created(decisions))
        ),
    )
    roles_table.append(new_roles.select(*db_roles.columns))
    return decisions.select(*REQUEST_KEY, "cluster_name", *REQUEST_PARTS, "outcome")
