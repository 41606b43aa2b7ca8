"""Column expressions that read messy text into typed values.

Each function takes and returns a ``Column`` and uses only built-in Spark
expressions, so it runs inside whole-stage code generation.  None of them
throws on bad input, with ANSI mode on or off: unreadable text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact spellings of a missing value in the retail exports (case-sensitive).
NULL_TOKENS = ["NULL", "null", "N/A", "n/a", "None", "none", "NaN", "nan", "na", ""]

# Date layouts, tried in this order; the first that matches the whole text wins.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yyyy", "dd-MM-yyyy", "MM/dd/yyyy"]

# Flag spellings, compared after upper-casing.
TRUE_TOKENS = ["TRUE", "YES", "Y", "1"]
FALSE_TOKENS = ["FALSE", "NO", "N", "0"]

# Known spellings of the United States and the value they become.
COUNTRY_ALIASES = {"US": "USA", "U.S.A.": "USA", "United States": "USA"}

# Order statuses that the shop recognises.
ORDER_STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"]

# Well-formed email: local part, one @, domain, dot and a letters-only suffix.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Product id: upper-case P followed by digits.
PRODUCT_ID_PATTERN = r"^P[0-9]+\z"

# Blanks around numbers: any ASCII code at or below 32.
_EDGE = r"[\x00-\x20]*"
_NUMBER = rf"^{_EDGE}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_EDGE}\z"
_INTEGER = rf"^{_EDGE}([+-]?[0-9]+)(?:\.[0-9]+)?{_EDGE}\z"
_UNSIGNED = r"^((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Trim blanks (U+0020 only) and turn the known null spellings into null."""
    tokens = tokens if tokens is not None else NULL_TOKENS
    if isinstance(c, str):
        # One SQL expression per column keeps plan building cheap on wide tables.
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(sql_literal(t) for t in tokens)
        return F.expr(f"CASE WHEN trim({name}) IN ({listed}) THEN NULL ELSE trim({name}) END")
    trimmed = F.trim(c)
    return F.when(~trimmed.isin(tokens), trimmed)


def parse_date(c: Column | str, formats: list[str] | None = None) -> Column:
    """The first layout whose whole-text shape and calendar both fit, else null."""
    c = _col(c)
    parsed = []
    for fmt in formats or DATE_FORMATS:
        shape = "^" + fmt.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}") \
            .replace("dd", "[0-9]{2}") + r"\z"
        parsed.append(F.when(c.rlike(shape), F.try_to_date(c, fmt)))
    return F.coalesce(*parsed)


def parse_boolean(c: Column | str) -> Column:
    """TRUE/YES/Y/1 and FALSE/NO/N/0 in any case; anything else is null."""
    word = F.upper(_col(c))
    return F.when(word.isin([*TRUE_TOKENS, *FALSE_TOKENS]), word.isin(TRUE_TOKENS))


def parse_number(c: Column | str) -> Column:
    """Decimal text (sign, fraction, exponent, edge blanks allowed) as DOUBLE."""
    # A text that does not match extracts as '', which casts to null.
    return F.regexp_extract(_col(c), _NUMBER, 1).try_cast("double")


def strip_money(c: Column | str, decimal_comma: bool = False) -> Column:
    """Drop '$' and thousands commas; optionally read 'digits,dd' as a decimal."""
    plain = F.regexp_replace(F.translate(_col(c), "$", ""), ",(?=[0-9]{3})", "")
    if not decimal_comma:
        return plain
    is_decimal = plain.rlike(r"^[0-9]+,[0-9]{2}\z")
    return F.when(is_decimal, F.translate(plain, ",", ".")).otherwise(plain)


def parse_money(c: Column | str, decimal_comma: bool = False) -> Column:
    """Money text as DOUBLE, signs kept; unreadable text is null."""
    return parse_number(strip_money(c, decimal_comma))


def parse_int(c: Column | str) -> Column:
    """Whole-number text as INT: the integer part of 'digits[.digits]', cut
    toward zero, when it fits 32 bits; anything else is null."""
    return F.regexp_extract(_col(c), _INTEGER, 1).try_cast("int")


def parse_weight(c: Column | str) -> Column:
    """Keep only digits and dots, then read a decimal number as FLOAT."""
    text = F.regexp_extract(F.regexp_replace(_col(c), r"[^0-9.]", ""), _UNSIGNED, 1)
    return text.try_cast("double").cast("float")


def clean_email(c: Column | str) -> Column:
    """Lower-cased address when well formed, else null."""
    c = _col(c)
    return F.when(c.rlike(EMAIL_PATTERN), F.lower(c))


def clean_phone(c: Column | str, min_len: int = 10, max_len: int = 15) -> Column:
    """Digits only, kept when there are between min_len and max_len of them."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits).between(min_len, max_len), digits)


def map_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Rewrite exact values by a small mapping; others pass through."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None
               else out.when(c == source, F.lit(target)))
    return c if out is None else out.otherwise(c)


def title_case(c: Column | str, strip_quotes: bool = False) -> Column:
    """Lower-case, then capitalise the first letter and each letter after a blank."""
    c = _col(c)
    if strip_quotes:
        c = F.regexp_replace(c, '"', "")
    return F.initcap(c)


def require_pattern(c: Column | str, pattern: str) -> Column:
    """The value when it matches the pattern, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c)


def require_values(c: Column | str, allowed: list[str]) -> Column:
    """The value when it is one of the allowed values, else null."""
    c = _col(c)
    return F.when(c.isin(allowed), c)


def require_range(c: Column | str, lo=None, hi=None, lo_inclusive: bool = True,
                  hi_inclusive: bool = True) -> Column:
    """The value when it lies within the bounds, else null."""
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if lo_inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if hi_inclusive else (c < hi))
    return F.when(cond, c)


def clamp_min(c: Column | str, floor=0) -> Column:
    """Values under the floor become the floor; null stays null."""
    c = _col(c)
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def later_or_null(earlier: Column | str, later: Column | str) -> Column:
    """The later date when the earlier one is known and not after it."""
    earlier, later = _col(earlier), _col(later)
    return F.when(earlier.isNotNull() & (later >= earlier), later)


def key_text(c: Column | str) -> Column:
    """Decimal text of an integer key, for matching against text keys."""
    return _col(c).cast("string")


def hour_start(c: Column | str) -> Column:
    """The start of the hour of a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ,
    computed from its wall-clock fields so no time zone is involved."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))
