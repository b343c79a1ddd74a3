"""Tests for column expressions. All email addresses and bank keys are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, expr, struct

from prorrata.functions import calendar, masking, money, text

TEXT_CASES = {
    money.parse_typed_amount: {
        **dict.fromkeys(
            ["1,234.50", "1.234,50", "1,234,50", "1234.50"], Decimal("1234.50")
        ),
        **dict.fromkeys(["$ 1.234", "1234", "0" * 40 + "1234"], Decimal(1234)),
        "-0,05": Decimal("-0.05"),
        "9" * 16 + ",99": Decimal("9" * 16 + ".99"),
        **dict.fromkeys(
            ["9" * 17, "1.5", "1,2345", ",50", "12\n", "+1", "mil", "", None]
        ),
    },
    money.parse_bank_amount: {
        "$ -12.50": Decimal("-12.50"),
        **dict.fromkeys(["12,50", "12.5", "1.234", "0" * 17, "1e3", None]),
    },
    money.parse_percentage: {
        "5,1": Decimal("5.10"),
        "100.00": Decimal(100),
        **dict.fromkeys(["100,01", "5.123", "-1", "5%", "5,", None]),
    },
    text.to_int: {
        **dict.fromkeys(["123", " 0123 ", "+123"], 123),
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.5", "1e3", "12\t", "１２", "-", " ", None]),
    },
    text.is_email: {
        **dict.fromkeys(["a@b.c", " @ . ", "@@@..", "a@.b.c"], True),
        **dict.fromkeys(["@b.c", "a@b.", "a@.c", "a.b@c", "", "@" * 50_000], False),
        None: None,
    },
    text.normalize_name: {
        **dict.fromkeys(["ÁNGELA  DE la ñ", " ángela de\tla Ñ "], "Ángela De La Ñ"),
        " ": "",
        None: None,
    },
    text.clean_email: {" Ana P@Mail.TEST ": "anap@mail.test"},
    text.clean_bank_key: {f" {'7' * 22} caja": "7" * 22, " 12 ": "12"},
    calendar.month_number: {
        "mayo ": 5,
        " DICIEMBRE": 12,
        "setiembre": None,
        "": None,
        None: None,
    },
    calendar.parse_date: {
        **dict.fromkeys(["29/02/2024", "2024-02-29"], date(2024, 2, 29)),
        **dict.fromkeys(
            ["29/02/2025", "1/2/2025", "2025-1-1", "0000-01-01", "2025-01-01 ", None]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_is_parsed_as_documented(spark, function):
    cases = TEXT_CASES[function]
    input_df = spark.createDataFrame([(case,) for case in cases], "text string")
    assert dict(input_df.select("text", function("text")).collect()) == cases


@pytest.mark.parametrize(
    "first_weekday, iso_day", [(calendar.SUNDAY, 7), (calendar.MONDAY, 1)]
)
def test_calendar_week_matches_reference(spark, first_weekday, iso_day):
    expected, week = {}, 0
    for day in (date(2000, 1, 1) + timedelta(n) for n in range(29 * 366)):
        week = (
            1
            if (day.month, day.day) == (1, 1)
            else week + (day.isoweekday() == iso_day)
        )
        expected[day] = week
    days_df = spark.createDataFrame([(day,) for day in expected], "day date")
    weeks_df = days_df.select("day", calendar.calendar_week("day", first_weekday))
    assert dict(weeks_df.collect()) == expected


def test_divide_to_cents_avoids_double_rounding(spark):
    rng = Random(3)
    pairs = [
        (rng.randrange(-(10**24), 10**24), rng.randrange(1, 10**15)) for _ in range(300)
    ]
    pairs += [
        (1, 200),
        (-1, 200),
        (10**12, 2 * 10**14 + 1),
        (-(10**12), 2 * 10**14 + 1),
        (0, 5),
    ]
    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(amounts, "a decimal(38,2), b decimal(28,2)")
    with localcontext(prec=80):
        for a, b, result in df.select("*", money.divide_to_cents(df.a, df.b)).collect():
            assert result == (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_late_fee_all_branches(spark):
    cases = {
        # (amount due, amount paid, first payment day, last payment day, second due day): fee
        (1000, 0, None, None, 20): 50,
        (1000, 0, 5, 6, 20): 50,
        (1000, 400, 10, 10, 20): 0,
        (1000, 400, 11, 20, 20): 12,
        (1000, 400, 5, 21, 20): 30,
        (1000, 400, 21, 21, 20): 30,
        (1000, 400, 20, 21, 20): 42,
        (1000, 1200, 21, 21, 20): -10,
        (1000, 400, 25, 25, None): 0,
        (None, 400, 5, 5, 20): 0,
        (None, 400, 21, 21, 20): None,
    }
    df = spark.createDataFrame(
        [*cases], "due int, paid int, first int, last int, second int"
    )
    day_exprs = {
        "first_paid": "first",
        "last_paid": "last",
        "first_due": 10,
        "second_due": "second",
    }
    dates_df = df.withColumns(
        {name: expr(f"make_date(2025, 6, {day})") for name, day in day_exprs.items()}
    )
    fees = dates_df.select(struct(df.columns), money.late_fee("due", "paid")).collect()
    assert {tuple(case): fee for case, fee in fees} == cases


def test_mask_and_salted_hash(spark):
    df = spark.createDataFrame([("𝒳 año",), ("abc",), ("",), (None,)], "value string")
    masked_df = df.select(
        masking.mask("value", keep_last=3), masking.mask("value", keep_first=1)
    )
    assert masked_df.collect() == [
        ("XXaño", "𝒳XXXX"),
        ("XXX", "XXX"),
        ("", ""),
        (None, None),
    ]
    hashed_df = spark.range(1).select(
        masking.salted_hash(col("id").cast(money.AMOUNT), "ñ")
    )
    assert hashed_df.first()[0] == sha256("ñ0.00".encode()).hexdigest()
