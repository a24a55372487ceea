"""Test data: a synthetic three-instance cluster described only by raw API responses, and five active operations."""

import json

_MEMBERS = [
    {"InstanceId": instance_id, "AvailabilityZone": f"us-west-2{zone}"}
    for instance_id, zone in zip("zyxz", "abcc")
]
_MACHINES = [
    {"InstanceId": instance_id, "PrivateIpAddress": f"ip-{instance_id}"}
    for instance_id in "xyz"
]
_NODES = [
    {
        "node_id": 1,
        "address": {"address_field": "ip-x:1"},
        "ServerVersion": {"major": 23},
    },
    {"node_id": 2, "address": {"address_field": "ip-y:1"}},
    {"node_id": 3},
]
_BODIES = [
    (
        "scaling_groups",
        {
            "AutoScalingGroups": [
                {"AutoScalingGroupName": "a_prod-g", "Instances": _MEMBERS}
            ]
        },
    ),
    ("instances", {"Reservations": [{"Instances": _MACHINES}]}),
    ("nodes", {"nodes": _NODES}),
    ("nodes", "not an object"),
    (
        "node_detail",
        {
            "desc": {"nodeId": 3},
            "storeStatuses": [{"metrics": {"ranges.unavailable": 1}}],
        },
    ),
    ("balancer_health", {"InstanceStates": [{"InstanceId": "gone"}]}),
]

LANDED_FLEET = dict(
    clusters=[
        dict(old_instance_ids=["x", "unknown", "y"]),
        dict(cluster_tag="unlisted", group_name="other"),
    ],
    operations=[
        dict(operation_id="replace"),
        dict(operation_id="grow", operation_type="scale", target_capacity=6),
        dict(operation_id="shrink", operation_type="scale", target_capacity=0),
        dict(operation_id="uneven", operation_type="scale", target_capacity=4),
        dict(operation_id="lost", cluster_tag="unlisted", target_capacity=3),
        dict(operation_id="over", status="completed"),
    ],
    api_pages=[
        dict(
            page_id=page_id,
            cluster_tag="a_prod",
            endpoint=endpoint,
            body=json.dumps(body),
        )
        for page_id, (endpoint, body) in enumerate(_BODIES)
    ],
)
