"""Tests for column expressions on typical and edge-case values. The malformed dates and JSON are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from revtide import Calendar
from revtide.frames import create_small_df
from revtide.functions.cleaning import (
    normalise_country,
    clamp_licenses,
    normalise_plan_name,
)
from revtide.functions.dates import month_index, month_label, parse_utc_date
from revtide.functions.money import monthly_amount, net_in_eur, net_of_tax
from revtide.months import to_index, to_label
from revtide.operators.staging import parse_checkout_metadata


def evaluate(spark, column, values, data_type="string"):
    """Return a dict mapping each input value of ``x`` to the result of the column expression."""
    return dict(
        create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        .select("x", column)
        .collect()
    )


def round_to_cents(value: Fraction) -> Decimal | None:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return (
        Decimal(cents if value > 0 else -cents).scaleb(-2) if cents < 10**18 else None
    )


def test_parse_utc_date_converts_iso_strings(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-31 23:59:59": date(2024, 1, 31),
        "2024-01-31T00:00": date(2024, 1, 31),
        "2024-01-31T23:59:59.999999999Z": date(2024, 1, 31),
        "2024-01-31T16:00:00-08:00": date(2024, 2, 1),
        "2024-01-31T15:59:59.9-08:00": date(2024, 1, 31),
        "2024-01-01T05:29+05:30": date(2023, 12, 31),
        "2024-01-01 08:00:00+0900": date(2023, 12, 31),
        "1969-12-31T23:00:00+01": date(1969, 12, 31),
    }
    assert evaluate(spark, parse_utc_date("x"), expected) == expected


def test_parse_utc_date_returns_null_for_invalid_strings(spark):
    invalid_dates = [
        None,
        "",
        "tbd",
        "2024",
        "2024-01",
        "2024-1-5",
        "31/01/2024",
        "2023-02-29",
        "2024-13-05",
    ]
    invalid_dates += [
        "0000-00-00",
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T",
        "2024-01-05 noon",
    ]
    invalid_dates += ["2024-01-05T25:00:00", "2023-02-29T10:00:00+01:00"]
    assert evaluate(spark, parse_utc_date("x"), invalid_dates) == dict.fromkeys(
        invalid_dates
    )


def test_month_labels_and_indexes_round_trip(spark):
    indexes = {
        label: to_index(label)
        for label in ("0001-01", "2023-12", "2024-01", "9999-12", "10000-01")
    }
    labels = {index: to_label(index) for index in indexes.values()}
    assert list(labels.values()) == list(indexes)
    assert evaluate(spark, month_index("x"), indexes) == indexes
    assert evaluate(spark, month_label("x"), labels, "int") == labels


@pytest.mark.parametrize(
    "months", [("2024-13", "2025-01"), ("2024-1", "2025-01"), ("2025-02", "2025-01")]
)
def test_calendar_rejects_invalid_month_ranges(months):
    with pytest.raises(ValueError):
        Calendar(*months)


def test_normalise_plan_name_trims_spaces_and_capitalises(spark):
    expected = {
        " scale UP": "Scale up",
        "éLITE  ": "Élite",
        "Team\t": "Team\t",
        "\xa0A": "\xa0a",
        " ": "",
        None: None,
    }
    assert evaluate(spark, normalise_plan_name("x"), expected) == expected


def test_clamp_licenses_enforces_minimum_of_one_and_preserves_null(spark):
    expected = {-1: 1, 0: 1, 1: 1, 7: 7, None: None}
    assert evaluate(spark, clamp_licenses("x"), expected, "int") == expected


def test_normalise_country_replaces_only_exact_aliases(spark):
    expected = {
        "US": "USA",
        "DE": "Germany",
        "us": "us",
        "US ": "US ",
        "NA": "NA",
        None: None,
    }
    assert evaluate(spark, normalise_country("x"), expected) == expected


def test_monthly_amount_rounds_half_away_from_zero(spark):
    monthly_by_net = {
        "121.50": "10.13",
        "-121.50": "-10.13",
        "0.06": "0.01",
        "0.05": "0.00",
    }
    expected = {
        Decimal(net): Decimal(monthly) for net, monthly in monthly_by_net.items()
    }
    assert evaluate(spark, monthly_amount("x"), expected, "decimal(18, 2)") == expected


def test_net_amounts_match_exact_rational_arithmetic(spark):
    rng = random.Random(0)

    def random_decimal(precision, scale):
        limit = 10 ** rng.randint(1, precision) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-scale)

    edge_cases = [
        ("9999999999999999.99", "0", "1"),
        ("9999999999999999.99", "-0.999999", "0.000001"),
        ("5000000000000000.00", "0", "0.5"),
        ("1.00", "99999999.999999", "99999999.999999"),
        ("100.00", "-1", "1"),
        ("100.00", "0", "0"),
        ("0.00", "0.19", "1.1"),
        ("0.01", "0", "2"),
        # Just below half a cent: double rounding would incorrectly round this up to one cent.
        ("5000.00", "0", "1000000.000001"),
    ]
    cases = [tuple(map(Decimal, edge_case)) for edge_case in edge_cases]
    cases += [
        (random_decimal(18, 2), random_decimal(8, 6), random_decimal(14, 6))
        for _ in range(2000)
    ]
    orders_df = create_small_df(
        spark, cases, "gross decimal(18, 2), tax decimal(14, 6), rate decimal(14, 6)"
    )
    net_df = orders_df.select(
        "*", net_of_tax("gross", "tax"), net_in_eur("gross", "tax", "rate")
    )
    for gross, tax, rate, net_local, net_eur in net_df.collect():
        exact_net = None if tax == -1 else Fraction(gross) / (1 + Fraction(tax))
        assert net_local == (None if exact_net is None else round_to_cents(exact_net))
        assert net_eur == (
            None
            if exact_net is None or rate <= 0
            else round_to_cents(exact_net / Fraction(rate))
        )


def parse_checkout_texts(spark, texts):
    parsed_df = parse_checkout_metadata(
        create_small_df(spark, [(text,) for text in texts], "checkout_metadata string")
    )
    return {row[0]: tuple(row[1:5]) for row in parsed_df.collect()}


def test_parse_checkout_metadata_reads_top_level_keys_only(spark):
    expected = {
        '{"currency": "usd", "exchange_rate": 1.1, "tax_percentage": "19"}': (
            True,
            "usd",
            Decimal("1.1"),
            19,
        ),
        ' {\n"tax_percentage": null,\r\n"exchange_rate": "2e-3"}\n': (
            True,
            None,
            Decimal("0.002"),
            0,
        ),
        '{"payout": {"currency": "EUR", "exchange_rate": 1}, "Currency": "X"}': (
            True,
            None,
            None,
            0,
        ),
        '{"exchange_rate": -1.0000005, "tax_percentage": 1e8}': (
            True,
            None,
            Decimal("-1.000001"),
            None,
        ),
        '{"exchange_rate": "1,5", "tax_percentage": "exempt"}': (
            True,
            None,
            None,
            None,
        ),
        '{"exchange_rate": true, "tax_percentage": [0]}': (True, None, None, None),
        '{"currency": "A", "currency": "A"}': (True, "A", None, 0),
        "{}": (True, None, None, 0),
        '{"exchange_rate": 1.00000049999999999999, "tax_percentage" :4999999999999999999.9e-25}': (
            True,
            None,
            1,
            0,
        ),
        '{"exchange_rate": "1.00000049999999999999"}': (True, None, 1, 0),
    }
    assert parse_checkout_texts(spark, expected) == expected


def test_parse_checkout_metadata_requires_single_json_object(spark):
    rate_json = '{"exchange_rate": 1}'
    malformed = [
        None,
        "",
        "null",
        "1",
        '"text"',
        "timeout",
        f"[{rate_json}]",
        rate_json[:-1],
        f"{rate_json} x",
        f"{rate_json}]",
    ]
    malformed += [
        rate_json + rate_json,
        f"{rate_json},{rate_json}",
        f"{rate_json},null",
        rate_json.replace('"', "'"),
        '{"exchange_rate": NaN}',
    ]
    malformed += [
        f"{rate_json},null] junk",
        rate_json + ',{"currency":"0"}]',
        '{"exchange_rate": 01.00000049999999999999}',
    ]
    assert parse_checkout_texts(spark, malformed) == dict.fromkeys(
        malformed, (False, None, None, 0)
    )
