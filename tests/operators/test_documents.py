"""Test strict JSON validation and permissive parsing. The malformed inputs are synthetic."""

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablon.operators.documents import parse_json_object, parse_json_array
from tests.support.rows import collect_sorted_tuples

INJECTION_DOCUMENTS = ('1],"values":[{"a":1}', '{"a":1},{"seal":true}]}')
INVALID_DOCUMENTS = (
    '{"a":1} x',
    '{"a":1}]}',
    '{"a":"1"',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
    "{},{}",
    '{"z":"\t"}',
    "",
    None,
)


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_invalid_json_parses_to_null(spark):
    parsed_df = parse_json_object(
        texts(spark, INVALID_DOCUMENTS + INJECTION_DOCUMENTS),
        col("text"),
        StructType.fromDDL("a string"),
    )
    assert collect_sorted_tuples(parsed_df, "valid_json", "document") == [
        (False, None)
    ] * len(INVALID_DOCUMENTS + INJECTION_DOCUMENTS)


def test_type_mismatch_nulls_only_affected_value(spark):
    cases = {
        '{"a":[1, "x"],"items":[{"n":1},7,{"n":"2"},"{\\"n\\":3}",{"n":4}]}': (
            '[1,"x"]',
            [1.0, None, None, None, 4.0],
        ),
        '{"a":"first","items":[{"n":1}],"a":"last","items":{}}': ("last", None),
        '[{"a":"in an array"}]': (None, None),
        "null": (None, None),
    }
    schema = StructType.fromDDL("a string, items array<struct<n: double>>")
    parsed_df = parse_json_object(texts(spark, cases), col("text"), schema).filter(
        "valid_json"
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "text", "document.a", "document.items.n"
        )
    } == cases


def test_parses_json_array_elements(spark):
    cases = {
        ' [{"a":1}, 2, {}] ': ["1", None, None],
        "[ ]": [],
        "[,]": None,
        "[1],[2]": None,
        '{"a":1}': None,
    }
    parsed_df = parse_json_array(
        texts(spark, cases), col("text"), StructType.fromDDL("a string")
    )
    assert dict(collect_sorted_tuples(parsed_df, "text", "elements.a")) == cases
