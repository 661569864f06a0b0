"""Test column expressions against plain Python implementations and handwritten cases."""

import json
import random
import unicodedata
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType

from tests.compare import create_df, collect_tuples
from tests.one_at_a_time import is_json as python_accepts
from tillworks.functions import clock
from tillworks.functions.json_text import get_field_text, is_json, with_object_fields
from tillworks.functions.numbers import exact_mean, parse_number
from tillworks.functions.text import match_canonical_value, folded
from tillworks.schema import PAYMENT_METHODS, PRICE_TYPE


def create_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string")


def evaluate_on_texts(spark, texts, expression):
    df = create_text_df(spark, texts)
    return dict(
        collect_tuples(df.select("text", expression(F.col("text")).alias("result")))
    )


def generate_corrupted_json():
    """Yield synthetic JSON documents with up to two random insertions, replacements or deletions."""
    rng = random.Random(5)
    seed_documents = [
        '{"a": [1, -2.5e3], "a": {"b": "x]\\n"}}',
        " [true, null] ",
        '"t"',
        "0",
        "{}",
        "",
    ]
    mutation_tokens = [*"[]{},:\"'\\ \n0.-+e/", "", "NaN"]
    for _ in range(5000):
        chars = list(rng.choice(seed_documents))
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(mutation_tokens)
        yield "".join(chars)


def test_is_json_matches_strict_parser(spark):
    texts = set(generate_corrupted_json())
    assert evaluate_on_texts(spark, texts, is_json) == {
        text: python_accepts(text) for text in texts
    }


def test_only_valid_json_objects_have_fields(spark):
    texts = set(generate_corrupted_json())
    parsed_df = with_object_fields(create_text_df(spark, texts), "text", "fields")
    valid_objects = {
        text
        for text in texts
        if python_accepts(text) and isinstance(json.loads(text), dict)
    }
    assert {
        text for text, _ in collect_tuples(parsed_df.where("fields IS NOT NULL"))
    } == valid_objects


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(json_values, min_size=10))
def test_is_json_accepts_json_dumps_output(spark, values):
    texts = [json.dumps(value, ensure_ascii=False, indent=1) for value in values]
    assert all(evaluate_on_texts(spark, texts, is_json).values())


def test_field_values_preserve_original_text(spark):
    expected = {
        '{"v": 1.50}': "1.50",
        '{"note": "a: 1.0 \\" b", "v": 2.004999999999999999999}': "2.004999999999999999999",
        '{"inner": {"v": 1.5}, "v": 1e2}': "1e2",
        '{"v": {"ms": 1.5}}': '{"ms":1.5}',
        '{"v": "first", "v": "last"}': "last",
        '{"v": true}': "true",
        '{"v": null}': None,
        '{"V": 1}': None,
    }
    parsed_df = with_object_fields(create_text_df(spark, expected), "text", "fields")
    assert (
        dict(
            collect_tuples(
                parsed_df.select("text", get_field_text(F.col("fields"), "v"))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "wanted"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7, "2147483648": None, " 1": None, "1\n": None},
        ),
        (ByteType(), {"127": 127, "128": None, "1.0": None, "": None}),
        (
            PRICE_TYPE,
            {"-1.005": Decimal("-1.01"), ".5": Decimal("0.5"), "1e2": 100, "1,5": None},
        ),
        (
            PRICE_TYPE,
            {
                "99999999.994": Decimal("99999999.99"),
                "99999999.995": None,
                "1e999": None,
            },
        ),
    ],
)
def test_parse_number_is_strict(spark, data_type, wanted):
    assert (
        evaluate_on_texts(spark, wanted, lambda text: parse_number(text, data_type))
        == wanted
    )


def test_folding_ignores_case_and_accents_only(spark):
    equivalence_groups = [
        ["Café", "CAFE", "café"],
        ["cafe "],
        ["VIỆT", "viet"],
        ["İz", "iz"],
        ["ΟΔΌΣ", "οδοσ"],
        ["Łódź", "lodz"],
        ["Søren", "soren"],
        ["đèn", "den"],
        *(
            [text, unicodedata.normalize("NFD", text)]
            for text in ("バッグ", "أ", "가방")
        ),
        ["जूते"],
        ["जूता"],
    ]
    keys = evaluate_on_texts(
        spark, [text for group in equivalence_groups for text in group], folded
    )
    assert all(len({keys[text] for text in group}) == 1 for group in equivalence_groups)
    assert len(set(keys.values())) == len(equivalence_groups)


def test_parse_number_handles_exponents_of_any_length(spark):
    huge_exponent = "9" * 400
    expected = {
        "1e0002": 100,
        f"1e-{huge_exponent}": 0,
        f"0e{huge_exponent}": 0,
        f"1e{huge_exponent}": None,
    }
    expected[f"0.{'0' * 1200}5e1201"] = 5
    assert (
        evaluate_on_texts(spark, expected, lambda text: parse_number(text, PRICE_TYPE))
        == expected
    )


def test_enum_values_are_canonicalized(spark):
    expected = {"netbanking": "NetBanking", "UPI ": None, "": None, None: None}
    assert (
        evaluate_on_texts(
            spark, expected, lambda text: match_canonical_value(text, PAYMENT_METHODS)
        )
        == expected
    )


def test_exact_mean_rounds_half_away_from_zero(spark):
    ratings = [(1, 1)] * 31 + [(1, 2)] + [(2, -1)] * 31 + [(2, -2), (3, None)]
    means_df = (
        create_df(spark, ratings, "key int, rating byte")
        .groupBy("key")
        .agg(exact_mean("rating"))
    )
    assert dict(collect_tuples(means_df)) == {
        1: Decimal("1.0313"),
        2: Decimal("-1.0313"),
        3: None,
    }


def test_clock_uses_utc_regardless_of_session_time_zone(cluster):
    # The preceding 30 days include a daylight saving time transition.
    timestamp = datetime(2025, 4, 1, 0, 30)
    df = cluster.range(1).select(
        clock.days_before(timestamp, 30).alias("start"),
        clock.format_month(clock.utc_month(clock.timestamp_or_now(timestamp))).alias(
            "month"
        ),
    )
    assert collect_tuples(df) == [
        (datetime(2025, 3, 2, 0, 30, tzinfo=timezone.utc), "2025-04")
    ]
