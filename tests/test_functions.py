"""Edge-case tests for column functions. The garbled and malformed strings are synthetic test data."""

import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perkmill.functions import dates, geo, headers, money, parsing, text
from perkmill.functions.ids import stable_uuid
from perkmill.plans.changes.payloads import parse_changes
from tests.support import evaluate, make_df, collect_sorted, table, utc

DECOMPOSED = unicodedata.normalize("NFD", "Vélo")

CASES = [
    (
        headers.ascii_name,
        "string",
        {
            "ID salarié": "id_salari_",
            "\xa0Moyen de déplacement\t": "moyen_de_d_placement",
            "Durée (min)": "dur_e_min_",
            "a___b": "a__b",
            "": "",
        },
    ),
    (
        headers.unicode_name,
        "string",
        {
            " ID SALARIÉ": "id_salarié",
            "Pratique d'un sport": "pratique_dun_sport",
            "Durée (min)": "durée_min",
            "Salaire-brut": "salairebrut",
            "a___b": "a___b",
        },
    ),
    (text.strip_space, "string", {"\t a  b\xa0\n": "a  b", " ": "", None: None}),
    (
        text.sport_name,
        "string",
        {DECOMPOSED: "vélo", " VÉLO\xa0": "vélo", " ": None, None: None},
    ),
    (
        text.fold_accents,
        "string",
        {"Vélo": "Velo", DECOMPOSED: "Velo", "œ": "œ", None: None},
    ),
    (
        parsing.parse_integer,
        "string",
        {"-045": -45, "1234567890": None, "45\n": None, "+4": None},
    ),
    (
        parsing.parse_number,
        "string",
        {"4.50": 4.5, "4,5": None, "1e3": None, "5.": None},
    ),
    (
        parsing.parse_date,
        "string",
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-1-1": None,
            "1/2/2024": None,
        },
    ),
    (
        geo.postcode_of,
        "string",
        {
            "BP 01000,\n03000 Loin": "03000",
            "02000 tél 0102030405": "02000",
            "123456": None,
        },
    ),
    (
        money.format_euros,
        "decimal(18,2)",
        {
            Decimal("8500.12"): "8,500.12 €",
            Decimal(0): "0.00 €",
            Decimal(-1e6): "-1,000,000.00 €",
        },
    ),
    (
        dates.utc_day,
        "timestamp",
        {
            utc(2024, 1, 31, 23, 59): date(2024, 1, 31),
            utc(1969, 12, 31, 23): date(1969, 12, 31),
        },
    ),
    (
        dates.week_start,
        "date",
        {date(2025, 1, 5): date(2024, 12, 30), date(2025, 1, 6): date(2025, 1, 6)},
    ),
]


@pytest.mark.parametrize(
    ("function", "as_type", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function(spark, function, as_type, expected):
    assert evaluate(spark, function, as_type, expected) == list(expected.values())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,15}\.[0-9]{2}[0459]{0,30}", fullmatch=True),
        min_size=20,
    )
)
def test_parse_money_rounds_half_to_even_at_any_precision(spark, amounts):
    amounts = [
        *amounts,
        "0.005",
        "0.015",
        "0.00500000000000000000000000000000000000000001",
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_EVEN):
        expected = [round(Decimal(amount), 2) for amount in amounts]
    assert evaluate(spark, parsing.parse_money, "string", amounts) == expected


def test_to_money_and_parse_money_round_consistently(spark):
    amounts = ["30000.125", "30000.135", "-0.005"]
    expected = ["30000.12", "30000.14", "0"]
    assert evaluate(spark, money.to_money, "double", map(float, amounts)) == [
        *map(Decimal, expected)
    ]
    for convert in (money.to_money, parsing.parse_money):
        assert evaluate(spark, convert, "string", amounts) == [*map(Decimal, expected)]


def test_great_circle_distance_for_quarter_of_equator(spark):
    endpoints = make_df(
        spark, "latitude double, longitude double", [(0.0, 0.0), (0.0, 90.0)]
    )
    start = F.min(geo.position())
    end = F.max(geo.position())
    assert endpoints.agg(geo.great_circle_km(start, end)).first()[0] == pytest.approx(
        10007.543
    )


def test_stable_uuid_avoids_concatenation_collisions(spark):
    parts = make_df(
        spark,
        "a string, b string",
        [("1", "23"), ("12", "3"), ("1:2", ""), ("1", ":2")],
    )
    ids = {
        id_
        for (id_,) in collect_sorted(
            parts.select(stable_uuid("row", F.col("a"), F.col("b")))
        )
    }
    assert len(ids) == 4
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", id_) for id_ in ids
    )


def parsed(spark, payloads, *columns):
    changes = [
        {"change_id": i, "op": "u", "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    result = parse_changes(table(spark, "activity_changes", changes))
    return [row[1:] for row in collect_sorted(result, "change_id", *columns)]


def test_payload_must_be_single_valid_json_object(spark):
    valid = ["{}", ' {"a": {"b": [1]}}\r\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
        "{}}",
    ]
    invalid += ['{"duration_min":5},{}] junk }', '{"a": 0%s}' % ("1" * 1_200)]
    statuses = parsed(spark, valid + invalid, "status")
    assert statuses == [("parsed",)] * len(valid) + [("rejected",)] * len(invalid)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '{"duration_min": "45", "distance_km": 7, "activity_type": "V\\u00e9lo"}',
        '{"duration_min": 45, "distance_km": "7", "activity_type": 5}',
        '{"duration_min": 2147483648, "distance_km": 1e999, "activity_type": ""}',
        '{"activity_type": "\\"%s", "distance_km": -%s, "duration_min": 5}'
        % (("9" * 1_200,) * 2),
    ]
    assert parsed(spark, payloads, "duration_min", "distance_km", "activity_type") == [
        (None, 7.0, "Vélo"),
        (45, None, None),
        (None, None, ""),
        (5, None, '"' + "9" * 1_200),
    ]
