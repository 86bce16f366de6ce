"""Pay and experience parsers as native Spark column expressions.

Free-text pay such as ``月薪 40,000~60,000 元`` or ``年薪 1,200,000`` becomes a
period, raw bounds and monthly NTD bounds.  The rules, applied in order:

1. Empty text, or any negotiable phrase, is unknown even when digits appear.
2. The period is the first marker group with a case-sensitive substring hit:
   yearly, then hourly; anything else is monthly.
3. The text is split on range separators; in each piece commas are removed and
   the first decimal number (any Unicode digits) is taken; pieces without a
   number are dropped.
4. Two or more numbers give min and max in order (never swapped); one number is
   min, and also max unless the text says ``以上``; none is unknown.
5. Yearly pay is divided by 12 and hourly pay multiplied by 176.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentgrid.functions.text import WHITESPACE_CLASS, fold_digits, strip_ws

# Phrases meaning "pay negotiable"; any of them makes the pay unknown.
NEGOTIABLE_PHRASES = ("面議", "面試後", "依公司規定", "電議", "待遇面議", "面談")
# Substrings marking yearly pay, checked first.
YEARLY_MARKERS = ("年薪", "/年", "/ 年", "per year", "annual", "/yr", "/ yr")
# Substrings marking hourly pay, checked when no yearly marker is present.
HOURLY_MARKERS = ("時薪", "/hr", "/ hr", "/小時", "/ 小時", "per hour", "hourly")
# Characters separating the two ends of a range.
RANGE_SEPARATORS = "[~\\-—到至]"
# Marker of an open-ended range ("and above").
OPEN_RANGE_MARKER = "以上"
MONTHS_PER_YEAR = 12.0
HOURS_PER_MONTH = 176.0


def _contains_any(col: Column, needles) -> Column:
    return F.exists(F.array(*[F.lit(n) for n in needles]), lambda n: F.instr(col, n) > 0)


def salary_struct(raw: Column) -> Column:
    """Parse free-text pay into ``struct<raw, salary_known, period, amount_min,
    amount_max, monthly_min, monthly_max>``; null text counts as empty."""
    text = F.coalesce(raw, F.lit(""))
    negotiable = (strip_ws(text) == "") | _contains_any(text, NEGOTIABLE_PHRASES)
    period = (
        F.when(_contains_any(text, YEARLY_MARKERS), F.lit("yearly"))
        .when(_contains_any(text, HOURLY_MARKERS), F.lit("hourly"))
        .otherwise(F.lit("monthly"))
    )
    pieces = F.split(fold_digits(text), RANGE_SEPARATORS)
    numbers = F.filter(
        F.transform(
            pieces,
            lambda p: F.regexp_extract(F.translate(p, ",，", ""), "(\\d+(?:\\.\\d+)?)", 1),
        ),
        lambda s: s != "",
    )
    n = F.size(numbers)
    first = F.try_element_at(numbers, F.lit(1)).try_cast("double")
    second = F.try_element_at(numbers, F.lit(2)).try_cast("double")
    amount_min = F.when(n >= 1, first)
    amount_max = F.when(n >= 2, second).when(
        (n == 1) & (F.instr(text, OPEN_RANGE_MARKER) == 0), first
    )
    known = ~negotiable & (n >= 1)

    def monthly(v: Column) -> Column:
        return (
            F.when(period == "yearly", v / F.lit(MONTHS_PER_YEAR))
            .when(period == "hourly", v * F.lit(HOURS_PER_MONTH))
            .otherwise(v)
        )

    return F.struct(
        text.alias("raw"),
        known.alias("salary_known"),
        F.when(known, period).otherwise(F.lit("unknown")).alias("period"),
        F.when(known, amount_min).alias("amount_min"),
        F.when(known, amount_max).alias("amount_max"),
        F.when(known, monthly(amount_min)).alias("monthly_min"),
        F.when(known, monthly(amount_max)).alias("monthly_max"),
    )


def monthly_point(monthly_min: Column, monthly_max: Column) -> Column:
    """Midpoint of the monthly bounds, else whichever bound exists."""
    return F.coalesce((monthly_min + monthly_max) / F.lit(2.0), monthly_min, monthly_max)


def seniority_years(raw: Column) -> Column:
    """Years of experience: the first digit run followed (after optional white
    space) by ``年``; null when there is none.  ``1-3年`` gives 3."""
    digits = F.regexp_extract(fold_digits(raw), f"(\\d+){WHITESPACE_CLASS}*年", 1)
    return F.when(raw.isNotNull(), F.nullif(digits, F.lit("")).try_cast("int"))
