"""Look up a role's client certificate in the secret listings by its tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    explode,
    format_string,
    left,
    length,
    min_by,
    struct,
)

from fleetwright.functions.columns import distinct_entries, is_true
from fleetwright.operators.joins import join_totals
from fleetwright.roles.requests import FILE, ROLE_KEY, parse_valid_requests
from fleetwright.sources.pages import usable_pages
from fleetwright.sources.responses import (
    CLUSTER_TAG_KEY,
    SECRETS,
    extract_secret_entries,
    get_tag_values,
)

CLUSTER_SUFFIX = "-db"
CERTIFICATE_TYPE = "client-public-cert"
LINK_FORMAT = "https://%1$s.console.example/secret?name=%2$s&region=%1$s"

# A secret's ARN is its name followed by a dash and six random characters.
ARN_SUFFIX_LENGTH = 7


def summarize_certificates(
    api_pages: DataFrame, link_format: str = LINK_FORMAT
) -> DataFrame:
    """Return the count of non-deprecated certificates tagged with each role key, and a link to the first match."""

    def explode_tag_values(tag_key: str) -> Column:
        return explode(distinct_entries(get_tag_values("tags", tag_key)))

    def strip_suffix(column: str, suffix_length: int) -> Column:
        return left(column, length(column) - suffix_length)

    certificates = (
        extract_secret_entries(usable_pages(api_pages, SECRETS))
        .filter(~is_true(col("description").startswith("DEPRECATED")))
        .filter(array_contains(get_tag_values("tags", "cred-type"), CERTIFICATE_TYPE))
        .withColumn("cluster_label", explode_tag_values(CLUSTER_TAG_KEY))
        .filter(col("cluster_label").endswith(CLUSTER_SUFFIX))
        .withColumn("cluster_name", strip_suffix("cluster_label", len(CLUSTER_SUFFIX)))
        .withColumn("deployment_env", explode_tag_values("environment"))
        .withColumn("role_name", explode_tag_values("client"))
    )
    return (
        certificates.groupBy(*ROLE_KEY)
        .agg(
            count_distinct("arn").alias("match_count"),
            min_by("arn", struct("seen.page_id", "seen.place")).alias("first_arn"),
        )
        .select(
            *ROLE_KEY,
            "match_count",
            strip_suffix("first_arn", ARN_SUFFIX_LENGTH).alias("secret_name")
        )
        .withColumn(
            "certificate_path", format_string(link_format, "region", "secret_name")
        )
    )


def get_certificate_links(role_files: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Return the certificate link for each read-only role in the service files, or null if there is no match."""
    readonly_requests = parse_valid_requests(role_files.filter("is_service")).filter(
        col("role_type") == "readonly"
    )
    roles = readonly_requests.select(*FILE, *ROLE_KEY).distinct()
    return join_totals(roles, ROLE_KEY, summarize_certificates(api_pages)).select(
        *FILE, "role_name", "match_count", "secret_name", "certificate_path"
    )
