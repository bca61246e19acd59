"""Shared SQL fragments for the DuckDB reference queries that tests compare the reports against.

The queries are written for clarity, not scale, and read the input tables as views of the same names.
"""

from orderlens.schema import DATE_COLUMNS, EXPORT_COLUMNS, KEY_COLUMNS, NOT_NULL_COLUMNS

TEXT_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name not in ("row_id", "sales"))


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing ASCII whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def title_case(expr: str) -> str:
    """Build SQL that converts each space-separated word to title case."""
    return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({expr}, ' ')], ' ')"


def try_parse_date(expr: str) -> str:
    """Build SQL that parses a day/month/year string as a date, returning null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d') AND {expr} NOT LIKE '%/0000' "
        f"THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"
    )


def all_not_null(columns: tuple[str, ...]) -> str:
    """Build a SQL predicate that checks that all given columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _round_ratio_sql(
    numerator: str, denominator: str, digits: int, half_even: bool
) -> str:
    # DuckDB divides decimals as doubles, so round the quotient using integer arithmetic.
    dividend = f"(abs(({numerator}) * 10000)::HUGEINT * {10**digits})"
    divisor = f"nullif(abs(({denominator}) * 10000)::HUGEINT, 0)"
    scaled_quotient = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        scaled_quotient += (
            f" - ((2 * {dividend} + {divisor}) % (4 * {divisor}) = 2 * {divisor})::INT"
        )
    return f"((sign({numerator}) * sign({denominator}) * ({scaled_quotient}))::DOUBLE / {10**digits})"


def half_up(numerator: str, digits: int, per: str = "1") -> str:
    """Build SQL that rounds an exact value or quotient half away from zero."""
    return _round_ratio_sql(numerator, per, digits, half_even=False)


def half_even(numerator: str, digits: int, per: str = "1") -> str:
    """Build SQL that rounds an exact value or quotient half to even."""
    return _round_ratio_sql(numerator, per, digits, half_even=True)


def build_typed_ctes(table: str) -> str:
    """Build the ``trimmed`` and ``typed`` CTEs over a table of raw export rows."""
    text_exprs = ", ".join(
        f"nullif({trim(name)}, '') AS {name}" for name in TEXT_COLUMNS
    )
    date_exprs = ", ".join(f"{try_parse_date(name)} AS {name}" for name in DATE_COLUMNS)
    return f"trimmed AS (SELECT * REPLACE ({text_exprs}) FROM {table}), typed AS (SELECT * REPLACE ({date_exprs}) FROM trimmed)"


DELIVERY_DAYS_EXPR = "(ship_date - order_date)::INT"
IS_DELAYED_EXPR = "coalesce(ship_date - order_date > 5, false)::INT"
DELAYED_COUNT_EXPR = "count(*) FILTER (ship_date - order_date > 5)"
TOTAL_SALES_EXPR = "coalesce(sum(sales), 0)"

TYPED_CTES = build_typed_ctes("raw_order_lines")
STANDARDIZED_CTE = f"""standardized AS (
    SELECT * REPLACE (coalesce(postal_code, '00000') AS postal_code, {title_case("segment")} AS segment) FROM typed
)"""
DEDUP_ORDER_BY = ", ".join(f"{name} NULLS LAST" for name in EXPORT_COLUMNS)
CLEANED_CTES = f"""{TYPED_CTES}, {STANDARDIZED_CTE}, cleaned AS (
    SELECT * FROM standardized WHERE {all_not_null(KEY_COLUMNS)}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {DEDUP_ORDER_BY}) = 1
)"""
LOADABLE_CTES = f"{TYPED_CTES}, {STANDARDIZED_CTE}, loadable AS (SELECT * FROM standardized WHERE {all_not_null(NOT_NULL_COLUMNS)})"
SHIPPED_CTES = (
    f"{TYPED_CTES}, shipped AS (SELECT * FROM typed WHERE {all_not_null(DATE_COLUMNS)})"
)
