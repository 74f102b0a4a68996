"""Parsers for free-form clinical and pharmacy fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.convert import DECIMAL_TEXT

MONEY = T.DecimalType(18, 4)

# Date forms the pharmacy feed uses, as (pattern of the trimmed text, Spark date format).
PHARMACY_DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def flexible_date(c: Column) -> Column:
    """Date from trimmed text in yyyy-mm-dd, yyyymmdd or mm/dd/yyyy form, else NULL."""
    t = F.trim(c)
    branches = None
    for pattern, fmt in PHARMACY_DATE_FORMS:
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        branches = (F.when(t.rlike(pattern), parsed) if branches is None
                    else branches.when(t.rlike(pattern), parsed))
    return branches


def plain_decimal(c: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Decimal from trimmed text that is a plain decimal number, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def plain_int(c: Column) -> Column:
    """Integer from trimmed text of optional sign and digits, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def folded(c: Column) -> Column:
    """Trimmed, inner runs of white space collapsed to one blank, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


# Blood pressure: a whole number, optionally with a fraction of zeros ("128.0").
_BP_NUMBER = r"[0-9]+(?:\.0+)?"
_BP_VALUE = r"^(" + _BP_NUMBER + r")$"
_BP_PAIR = r"^(" + _BP_NUMBER + r")\s*/\s*(" + _BP_NUMBER + r")$"


def _bp_int(text: Column) -> Column:
    return F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int")


def blood_pressure(systolic: Column, diastolic: Column) -> tuple[Column, Column, Column, Column]:
    """Parse reading text into (systolic, diastolic, systolic_unparsed, diastolic_unparsed).

    A systolic written as ``S/D`` gives both values when the diastolic text is blank.
    """
    s, d = F.trim(systolic), F.trim(diastolic)
    s_blank = F.coalesce(s == "", F.lit(True))
    d_blank = F.coalesce(d == "", F.lit(True))
    pair = d_blank & s.rlike(_BP_PAIR)
    s_single = s.rlike(_BP_VALUE)
    d_single = d.rlike(_BP_VALUE)
    sys_val = (F.when(pair, _bp_int(F.regexp_extract(s, _BP_PAIR, 1)))
               .when(s_single, _bp_int(s)))
    dia_val = (F.when(pair, _bp_int(F.regexp_extract(s, _BP_PAIR, 2)))
               .when(d_single, _bp_int(d)))
    sys_bad = ~s_blank & sys_val.isNull()
    dia_bad = ~d_blank & ~pair & dia_val.isNull()
    return sys_val, dia_val, sys_bad, dia_bad


_A1C = r"^(>)?\s*([0-9]+(?:[.,][0-9]+)?|[.,][0-9]+)\s*%?$"


def hba1c_value(c: Column) -> Column:
    """Percent value of an HbA1c result text; a leading ``>`` keeps the number, else NULL."""
    t = F.trim(c)
    number = F.regexp_replace(F.regexp_extract(t, _A1C, 2), ",", ".")
    return F.when(t.rlike(_A1C), number.try_cast("double"))


#: A bound, a number, and the unit if the laboratory wrote one.
_A1C_RESULT = r"(?i)^([<>]=?)?\s*([0-9]+(?:[.,][0-9]+)?|[.,][0-9]+)\s*(%|mmol/mol)?$"
#: The test code of results reported in mmol/mol.
_A1C_MMOL_CODE = "59261-8"


def hba1c_percent(result: Column, code: Column) -> tuple[Column, Column]:
    """An HbA1c result text as (percent, bound); the bound is ``<``, ``>`` or NULL.

    Results in mmol/mol are converted and rounded to a tenth. They are known by their unit or
    test code; without either, a number from 20 on is one, since no percentage is as high.
    Other text gives NULL for both.
    """
    t = F.trim(result)
    number = F.replace(F.regexp_extract(t, _A1C_RESULT, 2), F.lit(","), F.lit(".")).try_cast("double")
    unit = F.lower(F.regexp_extract(t, _A1C_RESULT, 3))
    in_mmol = (unit == "mmol/mol") | ((unit == "") & (F.coalesce(F.trim(code) == _A1C_MMOL_CODE, F.lit(False)) | (number >= 20)))
    bound = F.substring(F.regexp_extract(t, _A1C_RESULT, 1), 1, 1)
    return F.when(in_mmol, F.round(number * 0.09148 + 2.152, 1)).otherwise(number), F.when(bound != "", bound)


def npi_is_valid(c: Column) -> Column:
    """True when the trimmed identifier is ten digits whose last is the Luhn check digit
    of the prefix 80840 followed by its first nine digits."""
    t = F.trim(c)
    payload = F.concat(F.lit("80840"), F.substring(t, 1, 9))
    digit_sum = sum(_luhn_term(F.substring(payload, i, 1).cast("int"), 15 - i) for i in range(1, 15))
    check = (F.lit(10) - digit_sum % 10) % 10
    return t.rlike(r"^[0-9]{10}$") & (check == F.substring(t, 10, 1).cast("int"))


def _luhn_term(d: Column, position_from_right: int) -> Column:
    """A digit's Luhn contribution: every other digit from the right, starting with the
    rightmost, is doubled and its digits summed."""
    if position_from_right % 2 == 1:
        doubled = d * 2
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return d


# Letters whose full Unicode case folding differs from lower-casing them.
_FOLD_SPECIAL = (("ß", "ss"), ("ẞ", "ss"), ("ſ", "s"), ("ς", "σ"), ("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"))


def case_folded(c: Column) -> Column:
    """Trimmed text with Unicode case folding (lower-casing plus full-folding letters)."""
    out = F.lower(F.trim(c))
    for letter, folded_form in _FOLD_SPECIAL:
        out = F.replace(out, F.lit(letter), F.lit(folded_form))
    return out
