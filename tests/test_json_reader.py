"""Compare the incremental JSON reader with json.loads. All inputs are synthetic; many are deliberately malformed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from fleetwright.functions.json_reader import read_json

ENTRY_SCHEMA = StructType().add("n", IntegerType()).add("s", StringType())
DOCUMENT_SCHEMA = StructType().add("a", ArrayType(ENTRY_SCHEMA)).add("n", LongType())

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
entries = st.dictionaries(st.sampled_from("ns"), json_scalars)
json_values = st.recursive(
    json_scalars | entries,
    lambda child: st.lists(child) | st.dictionaries(st.sampled_from("anx"), child),
)
pages = st.fixed_dictionaries(
    {},
    optional={
        "a": st.lists(entries | json_values),
        "n": json_scalars,
        "x": json_values,
    },
)


def project_to_schema(value, data_type):
    if isinstance(data_type, StructType) and type(value) is dict:
        return {
            field.name: project_to_schema(value[field.name], field.dataType)
            for field in data_type
            if field.name in value
        }
    if isinstance(data_type, ArrayType) and type(value) is list:
        return [project_to_schema(element, data_type.elementType) for element in value]
    if isinstance(data_type, IntegralType) and type(value) is int:
        limit = 2**31 if data_type == IntegerType() else 2**63
        return value if -limit <= value < limit else None
    return (
        value.encode(errors="replace").decode()
        if data_type == StringType() and type(value) is str
        else None
    )


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(pages, st.sampled_from([None, 1]), st.randoms(use_true_random=False))
def test_matches_stdlib_parser_on_valid_and_mutated_json(page, indent, rng):
    payload = json.dumps(page, indent=indent, ensure_ascii=bool(indent))
    offsets = [rng.randrange(len(payload) + 1) for _ in range(8)]
    mutated = [
        payload[:i]
        + rng.choice(["", *'{}[],:"\\-0.e \n'])
        + payload[i + rng.randrange(2) :]
        for i in offsets
    ]
    for text in [payload, *mutated]:
        try:
            expected = project_to_schema(json.loads(text), DOCUMENT_SCHEMA)
        except ValueError:
            expected = None
        assert read_json(text, DOCUMENT_SCHEMA) == expected


def test_handles_deep_nesting_and_long_numbers_but_rejects_nonstandard_json():
    deeply_nested = "[" * 200_000 + "]" * 200_000
    assert read_json(
        f'{{"n": 1, "x": {deeply_nested}, "\\u006e": 2, "a": [{{"n": {"9" * 9000}}}]}}',
        DOCUMENT_SCHEMA,
    ) == {
        "n": 2,
        "a": [{"n": None}],
    }
    assert read_json('[1.50, "x", {"y": [ ]}]', ArrayType(VariantType())) == [
        "1.50",
        '"x"',
        '{"y": [ ]}',
    ]
    for text in (
        '{"x": NaN}',
        "{'n': 1}",
        '{"n": 01}',
        '{"n": 1,}',
        '{"n": 1} {}',
        '{"x": [}]}',
        '{"x": ١}',
        "",
    ):
        assert read_json(text, DOCUMENT_SCHEMA) is None
