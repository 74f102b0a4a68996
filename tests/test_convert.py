import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.convert import text_to_type, value_to_type
from carelake.functions.parse import (
    blood_pressure,
    case_folded,
    flexible_date,
    folded,
    hba1c_percent,
    hba1c_value,
    npi_is_valid,
)


def convert(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(text_to_type(F.col("v"), dtype)).collect()]


def test_integers(spark):
    got = convert(spark, [" 7 ", "+8", "-9", "12.0", "3000000000", "x", "", "  ", None, "007"], T.IntegerType())
    assert got == [7, 8, -9, None, None, None, None, None, None, 7]
    assert convert(spark, ["3000000000"], T.LongType()) == [3000000000]
    assert convert(spark, ["40000", "-32768"], T.ShortType()) == [None, -32768]


def test_decimals_round_half_up(spark):
    got = convert(spark, ["12.50", "12.34565", "-0.00005", ".5", "7.", "$12.30", "N/A", "1e3"], T.DecimalType(18, 4))
    assert got == [Decimal("12.5000"), Decimal("12.3457"), Decimal("-0.0001"), Decimal("0.5000"),
                   Decimal("7.0000"), None, None, None]


def test_dates(spark):
    got = convert(spark, ["2021-03-04", "2021-03-04 10:11:12.123", " 2021-03-04 ", "03/04/2021",
                          "2021-02-30", "2021", "2021-03-04T10:11"], T.DateType())
    d = dt.date(2021, 3, 4)
    assert got == [d, d, d, None, None, None, d]


def test_timestamps_utc_unless_offset(spark):
    df = spark.createDataFrame([("2021-03-04 10:11:12.123",), ("2021-03-04 10:11:12.123+02:00",),
                                ("2021-03-04 10:11:12-05:00",), ("2021-03-04",), ("junk",)], "v string")
    got = df.select(F.date_format(text_to_type(F.col("v"), T.TimestampType()), "yyyy-MM-dd HH:mm:ss.SSS")
                    ).collect()
    assert [r[0] for r in got] == ["2021-03-04 10:11:12.123", "2021-03-04 08:11:12.123",
                                   "2021-03-04 15:11:12.000", None, None]


def test_binary_hex(spark):
    got = convert(spark, ["0xAB", "0xab01", "0xABC", "AB", "0x"], T.BinaryType())
    assert got == [bytearray(b"\xab"), bytearray(b"\xab\x01"), None, None, None]


def test_strings_blank_is_null(spark):
    assert convert(spark, [" keep ", "", "   ", "NULL"], T.StringType()) == [" keep ", None, None, "NULL"]


def test_float(spark):
    assert convert(spark, ["18253.0", "", "x"], T.FloatType()) == [18253.0, None, None]


def test_integer_columns_keep_value_if_it_fits(spark):
    df = spark.createDataFrame([(7,), (3000000000,), (None,)], "v bigint")
    got = [r[0] for r in df.select(value_to_type(F.col("v"), T.LongType(), T.IntegerType())).collect()]
    assert got == [7, None, None]
    got = [r[0] for r in df.select(value_to_type(F.col("v"), T.LongType(), T.StringType())).collect()]
    assert got == ["7", "3000000000", None]


def test_pharmacy_dates(spark):
    df = spark.createDataFrame([("2024-01-05",), ("20240105",), ("01/05/2024",), ("1/5/2024",), ("2024-13-01",)],
                               "v string")
    got = [r[0] for r in df.select(flexible_date(F.col("v"))).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, None, None]


def test_blood_pressure_parsing(spark):
    rows = [("128", "80"), (" 128.0", "80.00"), ("140/90", None), ("140/90", "85"), ("refused", "80"),
            ("", ""), ("128.5", "80")]
    df = spark.createDataFrame(rows, "s string, d string")
    s, d, s_bad, d_bad = blood_pressure(F.col("s"), F.col("d"))
    got = [tuple(r) for r in df.select(s, d, s_bad, d_bad).collect()]
    assert got == [(128, 80, False, False), (128, 80, False, False), (140, 90, False, False),
                   (None, 85, True, False), (None, 80, True, False), (None, None, False, False),
                   (None, 80, True, False)]


def test_hba1c_values(spark):
    df = spark.createDataFrame([("7.2",), ("7.2%",), ("6,8",), (">14.0",), ("",), ("See note",)], "v string")
    got = [r[0] for r in df.select(hba1c_value(F.col("v"))).collect()]
    assert got == [7.2, 7.2, 6.8, 14.0, None, None]


def test_npi_check_digit(spark):
    df = spark.createDataFrame([("1234567893",), ("1234567890",), ("123456789",), (" 1234567893 ",)], "v string")
    got = [r[0] for r in df.select(npi_is_valid(F.col("v"))).collect()]
    assert got == [True, False, False, True]


def test_folding(spark):
    df = spark.createDataFrame([("  Medical   Oncology ", "Straße")], "a string, b string")
    row = df.select(folded(F.col("a")), case_folded(F.col("b"))).first()
    assert row[0] == "medical oncology"
    assert row[1] == "strasse"


def test_hba1c_percent_brings_units_together(spark):
    df = spark.createDataFrame([
        ("6,5 %", None), ("48 mmol/mol", None), ("48", "4548-4"), ("15", "59261-8"), (">14.0", None), ("<=4", None),
        ("See note", None), ("6.5 mg", None), ("", None), (None, "59261-8"), ("25 %", None),
    ], "v string, code string")
    got = [tuple(r) for r in df.select(*hba1c_percent(F.col("v"), F.col("code"))).collect()]
    assert got == [
        (6.5, None), (6.5, None), (6.5, None), (3.5, None), (14.0, ">"), (4.0, "<"),
        (None, None), (None, None), (None, None), (None, None), (25.0, None),
    ]
