import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyworks.functions.dates import format_iso_date, parse_day, to_utc_date
from tallyworks.functions.labels import band
from tallyworks.functions.numbers import (
    money_text,
    parse_quantity,
    rounded_mean,
    whole_units,
)
from tallyworks.functions.sketches import row_hash
from tallyworks.functions.text import canonical_name, contains_text, typo_keys


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="string"):
        values = list(values)
        results = (
            table([(value,) for value in values], f"value {data_type}")
            .select(column_fn(col("value")))
            .collect()
        )
        return {value: row[0] for value, row in zip(values, results)}

    return evaluate


def test_parse_quantity_parses_and_rounds_numeric_strings(apply):
    expected = {
        " 2": "2",
        "\t+3\r\n": "3",
        ".5": "0.5",
        "2.": "2",
        "007": "7",
        "25E-1": "2.5",
        "2.0005": "2.001",
        "-1.0005": "-1.001",
        "0.0004" + "9" * 60: "0",
        "999999999.9994": "999999999.999",
        "0" * 500 + "1": "1",
        "1" + "0" * 80 + "e-80": "1",
        "0." + "0" * 80 + "1e81": "1",
        "0e50": "0",
        "1e-999999999": "0",
        "-0.0e" + "9" * 400: "0",
        "1e" + "0" * 30 + "2": "100",
    }
    assert apply(parse_quantity, expected) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_parse_quantity_returns_null_for_invalid_input(apply):
    malformed = [
        None,
        "",
        " ",
        ".",
        "e1",
        "1e",
        "--1",
        "1,5",
        "1 000",
        "1.2.3",
        "nan",
        "inf",
        "1_0",
        "1d",
        "0x10",
        "１２",
    ]
    unsupported_whitespace = ["\N{NO-BREAK SPACE}1", "1\x00", "1\N{LINE SEPARATOR}"]
    out_of_range = [
        "1e9",
        "-999999999.9995",
        "1" * 400,
        "1e2147483647",
        "1e" + "9" * 400,
    ]
    assert set(
        apply(
            parse_quantity, malformed + unsupported_whitespace + out_of_range
        ).values()
    ) == {None}


def test_parse_quantity_matches_python_reference_on_random_strings(apply):
    def parse_in_python(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if Decimal(text).copy_abs() >= Decimal("999999999.9995"):
            return None
        return Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)

    rng = random.Random(0)
    texts = {
        "".join(rng.choices("0014599..e-+ ", k=rng.randint(1, 9))) for _ in range(5000)
    }
    assert apply(parse_quantity, texts) == {
        text: parse_in_python(text) for text in texts
    }


def test_rounded_mean_rounds_exact_quotient_once(table):
    rng = random.Random(0)
    pairs = [
        (593, 8),
        (-593, 8),
        (201, 200),
        (0, 3),
        (10**15 - 1, 2 * 10**17),
        (9 * 10**20, 100),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([8, 40, 200, 7])) for _ in range(2000)
    ]
    df = table(
        [(Decimal(total), n) for total, n in pairs], "total decimal(29,0), n bigint"
    )
    actual = [
        row[0] for row in df.select(rounded_mean(col("total"), col("n"))).collect()
    ]
    with localcontext() as context:
        context.prec = 60
        expected = [
            (Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total, n in pairs
        ]
    assert actual == expected
    assert Fraction(actual[0]) == Fraction(7413, 100)


def test_money_text_omits_thousands_separators_and_negative_zero(apply):
    expected = {
        "-1234.5": "-1234.50",
        "-0.004": "0.00",
        "0.125": "0.13",
        "-0.125": "-0.13",
        "1e7": "10000000.00",
    }
    assert list(
        apply(money_text, map(Decimal, expected), "decimal(31,5)").values()
    ) == list(expected.values())


def test_whole_units_truncates_toward_zero(apply):
    assert list(
        apply(
            whole_units, map(Decimal, ["23.999", "-2.5", "0.5"]), "decimal(18,3)"
        ).values()
    ) == [23, -2, 0]


def test_parse_day_accepts_only_strict_iso_dates(apply):
    texts = [
        "2025-03-05",
        "2025-3-5",
        " 2025-03-05",
        "2025-03-05T00",
        "2025-02-30",
        "2025",
        "junk",
        None,
    ]
    dates = apply(parse_day, texts)
    assert {text: day for text, day in dates.items() if day} == {
        "2025-03-05": date(2025, 3, 5)
    }


def test_utc_date_is_independent_of_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    timestamps = [datetime(2011, 12, 30, 12), datetime(2026, 1, 1, 23, 59, 59)]
    dates = apply(
        lambda timestamp: format_iso_date(to_utc_date(timestamp)),
        timestamps,
        "timestamp_ntz",
    )
    assert list(dates.values()) == ["2011-12-30", "2026-01-01"]


def test_contains_text_ignores_only_ascii_case_and_matches_wildcards_literally(apply):
    expected = {
        "x USB-кабель_k%": True,
        "usb-КАБЕЛЬ_k%": False,
        "usb-кабель kk": False,
        "usb-кабель_\N{KELVIN SIGN}%": False,
    }
    assert (
        apply(lambda text: contains_text(text, "Usb-кабель_K%"), expected) == expected
    )


def test_band_uses_inclusive_bounds_and_default_label_for_null(apply):
    expected = {90: "high", 89: "fair", 60: "fair", 59: "low", None: "low"}
    assert (
        apply(
            lambda score: band(score, {"high": 90, "fair": 60}, "low"),
            expected,
            "bigint",
        )
        == expected
    )


def test_name_variants_have_same_canonical_form(apply):
    # The names and their corrupted variants are synthetic.
    decomposed = "Ле\N{COMBINING DIAERESIS}вии\N{COMBINING BREVE}"
    variants = ["Лёвий", " ЛЕВИЙ\N{NO-BREAK SPACE}", decomposed]
    variants += ["Лёвий, ст.", 'Лёвий "мл."', "Лёвий\n(уточнить)", '"Лёвий"']
    assert set(apply(canonical_name, variants).values()) == {"левий"}
    assert set(apply(canonical_name, [None, "", " - ", "NULL", "?"]).values()) == {None}


def test_names_one_edit_apart_share_blocking_key(apply):
    matching_names = ["жалвинов", "жалвиннов", "жалвнов", "жалвенов", "жавлинов"]
    non_matching_names = ["жолвенов", "ива", "ира", ""]
    keys = {
        name: set(name_keys)
        for name, name_keys in apply(
            typo_keys, matching_names + non_matching_names
        ).items()
    }
    assert [name for name in keys if keys[name] & keys["жалвинов"]] == matching_names
    assert not keys["ива"] & keys["ира"]


def test_row_hash_distinguishes_nulls_empty_strings_and_column_positions(table):
    df = table(
        [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("", "")],
        "x string, y string",
    )
    assert df.select(row_hash("x", "y")).distinct().count() == 6
