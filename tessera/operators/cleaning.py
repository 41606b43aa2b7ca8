"""Table-level cleaning operators.

Each operator rewrites the named columns of a whole table in one projection
(or drops rows), so chains of them collapse into a single codegen stage.
The only operators that shuffle are ``deduplicate`` (an aggregation with a
map-side partial step) and ``fill_mean`` (a one-row scalar subquery).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions import parsing as P


def _cols(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def normalize_nulls(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Trim every text column and turn the known null spellings into null."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: P.null_tokens(c, tokens) for c in text_cols})


def parse_dates(df: DataFrame, cols: str | Iterable[str],
                formats: list[str] | None = None) -> DataFrame:
    """Read date text in the known layouts into DATE columns."""
    return df.withColumns({c: P.parse_date(c, formats) for c in _cols(cols)})


def parse_booleans(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Read yes/no style flags into BOOLEAN columns."""
    return df.withColumns({c: P.parse_boolean(c) for c in _cols(cols)})


def parse_money(df: DataFrame, cols: str | Iterable[str],
                decimal_comma: bool = False) -> DataFrame:
    """Read money text into DOUBLE columns."""
    return df.withColumns({c: P.parse_money(c, decimal_comma) for c in _cols(cols)})


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read text as int, float or double; unreadable values become null."""
    exprs: dict[str, Column] = {}
    for c, t in types.items():
        if t in ("int", "integer"):
            exprs[c] = P.parse_int(c)
        elif t == "float":
            exprs[c] = P.parse_number(c).cast("float")
        elif t == "double":
            exprs[c] = P.parse_number(c)
        else:
            raise ValueError(f"unsupported type {t!r} for column {c!r}")
    return df.withColumns(exprs)


def parse_measures(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Keep only digits and dots, then read FLOAT (units are dropped)."""
    return df.withColumns({c: P.parse_weight(c) for c in _cols(cols)})


def clean_emails(df: DataFrame, col: str) -> DataFrame:
    """Lower-case well-formed addresses and null the rest."""
    return df.withColumn(col, P.clean_email(col))


def clean_phones(df: DataFrame, col: str, min_len: int = 10, max_len: int = 15) -> DataFrame:
    """Reduce phone numbers to digits of a plausible length."""
    return df.withColumn(col, P.clean_phone(col, min_len, max_len))


def map_aliases(df: DataFrame, col: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rewrite exact spelling variants to one value."""
    return df.withColumn(col, P.map_values(col, mapping or P.COUNTRY_ALIASES))


def standardize_text(df: DataFrame, upper: Iterable[str] = (), title: Iterable[str] = (),
                     strip_quotes: Iterable[str] = ()) -> DataFrame:
    """Upper-case or title-case columns; ``strip_quotes`` columns are unquoted
    and title-cased."""
    exprs: dict[str, Column] = {c: F.upper(c) for c in upper}
    exprs.update({c: P.title_case(c) for c in title})
    exprs.update({c: P.title_case(c, strip_quotes=True) for c in strip_quotes})
    return df.withColumns(exprs)


def require_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Null values that do not match a regular expression."""
    return df.withColumn(col, P.require_pattern(col, pattern))


def require_values(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Null values outside an allowed list."""
    return df.withColumn(col, P.require_values(col, allowed))


def require_range(df: DataFrame, col: str, lo=None, hi=None, lo_inclusive: bool = True,
                  hi_inclusive: bool = True) -> DataFrame:
    """Null numbers outside a range."""
    return df.withColumn(col, P.require_range(col, lo, hi, lo_inclusive, hi_inclusive))


def clamp_min(df: DataFrame, cols: str | Iterable[str], floor=0) -> DataFrame:
    """Raise values below the floor to the floor; null stays null."""
    return df.withColumns({c: P.clamp_min(c, floor) for c in _cols(cols)})


def require_date_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Keep the later date only when the earlier one is known and not after it."""
    return df.withColumn(later, P.later_or_null(earlier, later))


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows where any required column is null."""
    return df.dropna(how="any", subset=list(required))


def fill_mean(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the column's mean over the whole table, cast to the
    column's type (an integer column truncates toward zero).

    The mean is a scalar subquery: one partial-plus-final aggregate whose
    single value reaches every task, so nothing is joined or collected.
    """
    dtype = df.schema[col].dataType
    mean = df.agg(F.avg(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean.cast(dtype)))


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls with constants per column."""
    return df.fillna(values)


def dedupe_impute_filter(df: DataFrame, keys: Iterable[str], mean_col: str,
                         constants: dict[str, object], predicate: Column) -> DataFrame:
    """Deduplicate on ``keys``, fill ``mean_col`` with its mean over the
    deduplicated rows, fill other nulls with constants, then filter."""
    out = fill_mean(deduplicate(df, list(keys)), mean_col)
    return fill_constant(out, constants).where(predicate)


def deduplicate(df: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """One row per key; null keys form one group.

    The surviving row is the smallest by the other columns in order,
    ascending with nulls last, so reruns and recomputations keep the same
    row.  It runs as an aggregation, whose map-side partial step folds
    repeated keys before the shuffle, so a hot key costs one row per input
    partition rather than all of its rows in one task.
    """
    keys = _cols(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    # Built as SQL text: one expression instead of many small calls.
    order = ", ".join(f"isnull({_q(c)}) AS n{i}, {_q(c)} AS v{i}" for i, c in enumerate(others))
    best = df.groupBy(*keys).agg(F.expr(f"min(struct({order}))").alias("_best"))
    slot = {c: i for i, c in enumerate(others)}
    return best.selectExpr(*[_q(c) if c in keys else f"_best.v{slot[c]} AS {_q(c)}"
                             for c in df.columns])


def _q(name: str) -> str:
    """A quoted column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"
