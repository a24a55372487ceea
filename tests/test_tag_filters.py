import random

from fleetwright.inventory import machines
from fleetwright.inventory.tag_filters import audit_cluster_tags, select_by_filters
from fleetwright.sources.feeds import Feeds
from tests.support import create_feed_df, physical_plan, values

FILTER_SCHEMA = "filter_set string, tag_key string, tag_value string"


def holds(tags, key, value):
    tags = [tag for tag in tags or [] if tag and tag["tag_key"] is not None]
    if value is None:
        return any(tag["tag_key"] == key for tag in tags)
    return (
        dict(tag_key=key, tag_value=value.removeprefix("!")) in tags
    ) != value.startswith("!")


def test_many_filter_sets_with_negations_match_brute_force_without_cross_join(
    spark, many_tasks
):
    rng = random.Random(1)
    tag_keys = [*"abcdefgh", "A", 'a","', None]
    tag_values = [*map(str, range(12)), "", "!0", "null", None]

    def generate_tag():
        return dict(tag_key=rng.choice(tag_keys), tag_value=rng.choice(tag_values))

    def generate_filter():
        value = rng.choice(tag_values)
        return rng.choice(tag_keys), (
            f"!{value}" if value is not None and rng.random() < 0.25 else value
        )

    tags_by_instance = {
        f"i{n}": [generate_tag() for _ in range(rng.randrange(25))] for n in range(60)
    } | {"none": None, "null": [None]}
    filter_sets = {
        f"set{n}": [generate_filter() for _ in range(rng.randint(1, 4))]
        for n in range(10_000)
    }
    filters = spark.createDataFrame(
        [
            (name, *predicate)
            for name, predicates in filter_sets.items()
            for predicate in predicates
        ],
        FILTER_SCHEMA,
    )
    resources = create_feed_df(
        spark,
        "instances",
        [dict(instance_id=name, tags=tags) for name, tags in tags_by_instance.items()],
    )
    selected_df = select_by_filters(
        resources.select("instance_id", "tags"), filters, "instance_id"
    )

    assert not any(
        operator in physical_plan(selected_df)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )
    assert values(selected_df) == sorted(
        (name, instance_id)
        for name, predicates in filter_sets.items()
        for instance_id, tags in tags_by_instance.items()
        if all(holds(tags, *predicate) for predicate in predicates)
    )
    assert select_by_filters(resources, filters.limit(0), "instance_id").isEmpty()


def test_filter_table_matches_equivalent_literal_filters(spark, rough_dir):
    instances = Feeds(spark, rough_dir).instances.select(
        "instance_id", "cluster_tag", "instance_state", "tags"
    )
    rows = [
        (name, *predicate)
        for name, predicates in machines.TAG_FILTER_SETS.items()
        for predicate in predicates
    ]
    selected_df = select_by_filters(
        instances, spark.createDataFrame(rows, FILTER_SCHEMA), "instance_id"
    )
    assert values(selected_df) == values(machines.select_by_tags(instances)) != []


def test_tag_audit_avoids_broadcast_even_for_small_inputs(spark, rough_dir):
    feeds = Feeds(spark, rough_dir)
    audit_df = audit_cluster_tags(feeds.clusters, feeds.instances)
    assert audit_df.collect() and "Broadcast" not in physical_plan(audit_df)
