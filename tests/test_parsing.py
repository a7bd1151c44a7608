from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from revmart.functions import money, parsing
from revmart.functions.literals import text_literal


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def convert(request, frame, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_conversion(conversion, texts):
        df = frame("text string", [(text,) for text in texts])
        return dict(df.selectExpr("text", conversion.of("text")).collect())

    return apply_conversion


def test_date_parsing_accepts_only_valid_iso_dates(convert):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-5 ",
        "2024-01-5T",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01",
    ]
    invalid += [
        "2024-01-05T00",
        "20240-1-05",
        "+024-01-05",
        "0000-01-01",
        "٢٠٢٤-٠١-٠٥",
        "n/a",
        "",
        None,
    ]
    assert convert(parsing.DATE, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_decimal_parsing_rounds_half_away_from_zero_and_nulls_invalid_input(convert):
    valid = {
        " 87.505 ": "87.51",
        "-0.005": "-0.01",
        ".5": "0.50",
        "5.": "5",
        "+1.5E2": "150",
        "9e-05": "0",
    }
    invalid = [
        "999.995",
        "1e9",
        "1,250.00",
        "nan",
        "Infinity",
        "\t5",
        "5\n",
        "٥",
        "1 2",
        "1e",
        ".",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert convert(parsing.decimal(5, 2), expected) == expected


def test_decimal_parsing_handles_exponents_of_any_length(convert):
    valid = {
        "1e-10000": 0,
        "0e10000": 0,
        "0e99": 0,
        "-7e-99999999999999999999": 0,
        f"25{'0' * 10_000}e-10000": 25,
    }
    expected = valid | dict.fromkeys(
        ["1e10000", "1e2147483647", "-1e99999999999999999999"]
    )
    assert convert(parsing.decimal(5, 2), expected) == expected


def test_trimming_removes_only_spaces(convert):
    expected = {"  a b ": "a b", "\ta\n": "\ta\n", " a": " a", "  ": None, None: None}
    assert convert(parsing.TRIMMED_OR_NULL, expected) == expected


def test_integer_and_boolean_parsing_preserves_nulls(convert):
    integers = {"9223372036854775807": 2**63 - 1, "-007": -7, None: None}
    booleans = {
        "TRUE": True,
        "y": True,
        "1": True,
        "No": False,
        "f": False,
        "0": False,
        None: None,
    }
    assert convert(parsing.INTEGER, integers) == integers
    assert convert(parsing.BOOLEAN, booleans) == booleans


@pytest.mark.parametrize(
    ("conversion", "text"),
    [
        (parsing.INTEGER, "1.5"),
        (parsing.INTEGER, "9" * 19),
        (parsing.BOOLEAN, "maybe"),
        (parsing.BOOLEAN, ""),
    ],
)
def test_invalid_integers_and_booleans_raise(convert, conversion, text):
    with pytest.raises(PySparkException, match="text is not a"):
        convert(conversion, [text])


def test_add_and_subtract_preserve_decimal_precision(frame):
    large = Decimal("12345678901234567890.00000001")
    tiny = Decimal("0.000000000000001")
    totals_df = frame("a decimal(38, 8), b decimal(38, 15)", [(large, tiny)])
    row = totals_df.selectExpr(
        money.add("a", "b", "b", scale=15), money.subtract("a", "b", scale=15)
    ).first()
    assert row[0] == Decimal("12345678901234567890.000000010000002")
    assert row[1] == Decimal("12345678901234567890.000000009999999")


def test_text_literal_preserves_quotes_and_backslashes(spark):
    text = "it's \\' OR true -- \\"
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text
