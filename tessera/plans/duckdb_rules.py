"""The cleaning rules spelled as DuckDB SQL.

The jobs in this package state their expected results as DuckDB SQL over
the same tables; these helpers spell each per-value rule once so that the
statements stay readable.  They return SQL text fragments.
"""

from __future__ import annotations

from tessera.functions.parsing import (COUNTRY_ALIASES, FALSE_TOKENS, NULL_TOKENS,
                                       ORDER_STATUSES, TRUE_TOKENS)


def _list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_EDGE = r"[\x00-\x20]*"
_NUMBER = rf"^{_EDGE}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_EDGE}$"
_INTEGER = rf"^{_EDGE}([+-]?)([0-9]+)(?:\.[0-9]+)?{_EDGE}$"
_UNSIGNED = r"^((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$"
_DATE_LAYOUTS = [  # (shape, strptime format), in the order they are tried
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
]


def null_tokens(x: str) -> str:
    return (f"CASE WHEN trim({x}, ' ') IN ({_list(NULL_TOKENS)}) THEN NULL "
            f"ELSE trim({x}, ' ') END")


def parse_date(x: str) -> str:
    parts = [f"CASE WHEN regexp_full_match({x}, '{shape}') "
             f"THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
             for shape, fmt in _DATE_LAYOUTS]
    return "COALESCE(" + ", ".join(parts) + ")"


def parse_boolean(x: str) -> str:
    return (f"CASE WHEN upper({x}) IN ({_list(TRUE_TOKENS)}) THEN true "
            f"WHEN upper({x}) IN ({_list(FALSE_TOKENS)}) THEN false END")


def parse_number(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{_NUMBER}') "
            f"THEN TRY_CAST(regexp_extract({x}, '{_NUMBER}', 1) AS DOUBLE) END")


def strip_money(x: str, decimal_comma: bool = False) -> str:
    text = f"regexp_replace(regexp_replace({x}, '\\$', '', 'g'), ',([0-9]{{3}})', '\\1', 'g')"
    if decimal_comma:
        text = f"regexp_replace({text}, '^([0-9]+),([0-9]{{2}})$', '\\1.\\2')"
    return text


def parse_money(x: str, decimal_comma: bool = False) -> str:
    return parse_number(strip_money(x, decimal_comma))


def parse_int(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{_INTEGER}') THEN TRY_CAST("
            f"regexp_extract({x}, '{_INTEGER}', 1) || regexp_extract({x}, '{_INTEGER}', 2)"
            f" AS INTEGER) END")


def parse_weight(x: str) -> str:
    digits = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return (f"CAST(CASE WHEN regexp_matches({digits}, '{_UNSIGNED}') "
            f"THEN TRY_CAST({digits} AS DOUBLE) END AS FLOAT)")


def clean_email(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN lower({x}) END")


def clean_phone(x: str) -> str:
    digits = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) BETWEEN 10 AND 15 THEN {digits} END"


def map_country(x: str) -> str:
    whens = " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in COUNTRY_ALIASES.items())
    return f"CASE {whens} ELSE {x} END"


def title_case(x: str, strip_quotes: bool = False) -> str:
    if strip_quotes:
        x = f"replace({x}, '\"', '')"
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def order_status(x: str) -> str:
    return f"CASE WHEN upper({x}) IN ({_list(ORDER_STATUSES)}) THEN upper({x}) END"


def survivor(table: str, key: str, columns: list[str]) -> str:
    """One row per key, the smallest by the other columns, nulls last."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    cols = ", ".join(columns)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS rn_ FROM {table}) WHERE rn_ = 1")
