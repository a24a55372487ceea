import json
import re

from fleetwright import Feeds
from fleetwright.catalog import QUERIES
from fleetwright.roles import grants, provisioning
from fleetwright.roles.requests import ROLE_KEY
from fleetwright.sources.role_files import read_role_folder
from tests.support import AS_OF, create_feed_df, values

ORIGIN = dict(
    bucket_name="roles", deployment_env="prod", region="us-west-2", account_name="main"
)

WRITE_PRIVILEGES = "SELECT, INSERT, UPDATE, DELETE"
OWNER_PRIVILEGES = f"CREATE, DROP, {WRITE_PRIVILEGES}"
REPORTING_PRIVILEGES = [
    "CONNECT, ZONECONFIG",
    "SELECT",
    "SELECT",
    "SELECT, ZONECONFIG",
    "USAGE",
    "USAGE",
]
EXPECTED_GRANTS = {
    "readonly": [
        "CONNECT",
        WRITE_PRIVILEGES,
        OWNER_PRIVILEGES,
        OWNER_PRIVILEGES,
        "USAGE",
        "EXECUTE",
    ],
    "app": [
        "CONNECT",
        WRITE_PRIVILEGES,
        OWNER_PRIVILEGES,
        f"{OWNER_PRIVILEGES}, USAGE",
        "CREATE, USAGE",
        "USAGE",
        "EXECUTE",
    ],
    "dba": [
        "CREATE, DROP, CONNECT, ZONECONFIG",
        OWNER_PRIVILEGES,
        "ALL",
        "ALL",
        "ALL",
        "ALL",
        "EXECUTE",
    ],
    "ui": REPORTING_PRIVILEGES,
    "mode": REPORTING_PRIVILEGES,
    "analytics_exporter": REPORTING_PRIVILEGES,
}


def test_provisions_roles_from_folder(spark, store, tmp_path):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "a").write_text(
        "readonly:d:r\napp:d:r\napp:e:r\nboss:d:x\napp:d:old\napp:d:s\n"
    )
    files_df = read_role_folder(
        spark, str(tmp_path / "bucket"), is_service=True, **ORIGIN
    )
    # The secret's name and tags are made up for this test.
    tags = [
        ("db_cluster_name", "a-db"),
        ("cred-type", "client-public-cert"),
        ("environment", "prod"),
    ]
    tags += [("client", "r"), ("client", "s")]
    secrets_response = {
        "SecretList": [
            {
                "ARN": "cert-123456",
                "Tags": [{"Key": key, "Value": value} for key, value in tags],
            }
        ]
    }
    pages_df = create_feed_df(
        spark,
        "api_pages",
        [dict(page_id=1, endpoint="secrets", body=json.dumps(secrets_response))],
    )
    existing_roles_df = create_feed_df(
        spark, "db_roles", [dict(role_name="old", database_name="d")]
    )

    def run_provisioning():
        outcomes_df = provisioning.provision_roles(
            store, files_df, existing_roles_df, pages_df, AS_OF
        )
        return [outcome for _, outcome in values(outcomes_df, "line_no", "outcome")]

    assert run_provisioning() == [
        "created",
        "exists",
        "conflict",
        "unknown_type",
        "exists",
        "created",
        "malformed",
    ]
    assert run_provisioning() == [
        "exists",
        "exists",
        "conflict",
        "unknown_type",
        "exists",
        "exists",
        "malformed",
    ]
    certificate_url = (
        "https://us-west-2.console.example/secret?name=cert&region=us-west-2"
    )
    stored_roles = values(
        store[provisioning.ROLES].read(), "role_name", "certificate_path"
    )
    assert stored_roles == [("old", None), ("r", certificate_url), ("s", None)]
    assert values(store[provisioning.REJECTED_REQUESTS].read(), "line_no", "text") == [
        (3, "app:e:r"),
        (4, "boss:d:x"),
        (7, ""),
    ]
    assert values(
        store[provisioning.PLANNED_GRANTS].read().groupBy("role_name").count()
    ) == [("r", 7), ("s", 8)]


def test_read_role_folder_preserves_file_names_and_contents(spark, tmp_path):
    contents = {"a b+c%20_d_é": b" x\r\n\n", "binary": b"\xff", "empty": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_role_folder(spark, str(tmp_path), is_service=False, **ORIGIN)
    assert files_df.dtypes == create_feed_df(spark, "role_files", []).dtypes
    assert dict(values(files_df, "object_key", "content")) == {
        "a b+c%20_d_é": " x\r\n\n",
        "binary": None,
        "empty": "",
    }


def test_identifiers_are_escaped_to_prevent_sql_injection(spark):
    role_df = create_feed_df(
        spark, "db_roles", [dict(role_name='r"; %2$s', database_name='d"')]
    )
    statements_df = grants.build_grant_statements(
        role_df.selectExpr("*", "'ui' AS role_type")
    )
    assert values(statements_df, "statement_no", "sql_text")[:4] == [
        (
            1,
            'CREATE ROLE IF NOT EXISTS "r""; %2$s" WITH LOGIN NOSQLLOGIN VIEWACTIVITYREDACTED;',
        ),
        (2, 'GRANT CONNECT, ZONECONFIG ON DATABASE "d""" TO "r""; %2$s";'),
        (3, 'USE "d"""; GRANT SELECT ON TABLE * TO "r""; %2$s";'),
        (
            4,
            'USE "d"""; ALTER DEFAULT PRIVILEGES FOR ALL ROLES GRANT SELECT ON SEQUENCES TO "r""; %2$s";',
        ),
    ]


def test_grant_statements_match_sequential_request_processing(spark, rough_dir):
    feeds = Feeds(spark, rough_dir)
    existing_keys = set(values(feeds.db_roles, *ROLE_KEY))
    created_roles = {}
    for file in feeds.role_files.orderBy(
        "is_service", "bucket_name", "object_key", ascending=[0, 1, 1]
    ).collect():
        if not file.is_service and file.object_key.count("_") != 2:
            continue
        cluster = file.object_key if file.is_service else file.object_key.split("_")[0]
        content = file.content or ""
        for parts in (
            text.split(":")
            for text in (content.split("\n") if file.is_service else [content])
        ):
            key = (
                cluster,
                file.deployment_env,
                file.region,
                file.account_name,
                parts[-1],
            )
            if (
                len(parts) == 3
                and all(parts)
                and parts[0] in EXPECTED_GRANTS
                and key not in existing_keys
            ):
                created_roles.setdefault(key, parts[0])

    grants_by_role = {}
    for *key, statement_no, _, _, sql_text in values(
        QUERIES["role_grant_statements"](spark, rough_dir)
    ):
        assert "PASSWORD" not in sql_text and sql_text.startswith("CREATE ROLE") == (
            statement_no == 1
        )
        privileges = re.findall("GRANT (.+?) ON", sql_text)
        grants_by_role.setdefault(tuple(key), []).extend(privileges)
    assert (
        grants_by_role
        == {key: EXPECTED_GRANTS[role_type] for key, role_type in created_roles.items()}
        != {}
    )
