"""Parsers for raw string columns. Missing or malformed values become null instead of raising an error.

Spark's built-in casts are too lenient for accounting data (they accept `2024`, `1d` and `Infinity`), so each
value is validated against a regex first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Rupees and paise. Sums of decimals are exact, so they don't depend on how rows are partitioned.
MONEY = "decimal(18,2)"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_ISO_DATE_PATTERN = r"r'^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z'"
_NUMBER_PATTERN = r"r'^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z'"
# Fast path for nearly all numbers: the digit limit guarantees that the value is in range.
_SHORT_NUMBER_PATTERN = r"r'^ *[+-]?[0-9]{1,15}+(?:\.[0-9]*+)? *\z'"


class ColumnParser:
    """A parser for a string column, called with the column name.

    Parsers are defined as SQL strings because every plan applies them to dozens of columns, and a single
    `selectExpr` over their `sql` is several times faster to build than the equivalent `Column` objects.
    """

    def __init__(self, sql: Callable[[str], str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, name: str) -> Column:
        return expr(self.sql(name))


@ColumnParser
def read_text(name: str) -> str:
    """Return the string unchanged, or null if it is a missing-value marker."""
    return f"CASE WHEN {name} NOT IN ({_MARKER_LIST}) THEN {name} END"


@ColumnParser
def read_date(name: str) -> str:
    """Parse a valid `yyyy-MM-dd` date, ignoring leading and trailing spaces."""
    return (
        f"CASE WHEN {name} RLIKE {_ISO_DATE_PATTERN} THEN try_cast({name} AS date) END"
    )


@ColumnParser
def read_number(name: str) -> str:
    """Parse a decimal number of magnitude below 1e15 as a double. Sign, fraction and exponent are optional."""
    value = f"try_cast({name} AS double)"
    return f"""CASE WHEN {name} RLIKE {_SHORT_NUMBER_PATTERN} OR ({name} RLIKE {_NUMBER_PATTERN} AND abs({value}) < 1e15)
                    THEN {value} END"""


@ColumnParser
def read_amount(name: str) -> str:
    """Parse a monetary amount directly from string to decimal, rounding half away from zero.

    Values too small to round to a paisa skip the decimal cast, which would stall on an extreme exponent.
    """
    magnitude = f"abs(try_cast({name} AS double))"
    amount = f"try_cast({name} AS {MONEY})"
    return f"""CASE WHEN {name} RLIKE {_SHORT_NUMBER_PATTERN} THEN {amount}
                    WHEN {name} RLIKE {_NUMBER_PATTERN} AND {magnitude} < 1e15 THEN if({magnitude} < 1e-3, 0, {amount}) END"""


@ColumnParser
def read_whole_number(name: str) -> str:
    """Parse a whole number that fits in an int. For example, `30.0` becomes 30."""
    number = read_number.sql(name)
    return f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS int) END"
