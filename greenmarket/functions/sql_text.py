"""SQL text fragments for the DuckDB statements that restate the queries.

The statements check the Spark queries independently, so they follow the
same exact-arithmetic rules written in DuckDB's dialect: measures are cast
to wide decimals, and a rounded ratio is computed on scaled integers
(``HUGEINT``) because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

# Text values that mean NULL in the raw inputs.
NULL_TOKENS_SQL = "('NULL', 'null', 'N/A', '')"


def measure(x: str) -> str:
    """Exact decimal of a double measure (six places, as in the Spark code).

    ``TRY_CAST``: rows with NaN are rejected at load, but DuckDB may evaluate
    a projection before the filter that removes them.
    """
    return f"CAST(TRY_CAST({x} AS DECIMAL(16,6)) AS DECIMAL(38,6))"


def amount(x: str) -> str:
    """Exact decimal of a stored amount rounded to four places."""
    return f"CAST({x} AS DECIMAL(38,4))"


def rounded(x: str, places: int) -> str:
    """Round an exact value half away from zero, as a double."""
    return f"CAST(round({x}, {places}) AS DOUBLE)"


def _scaled(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,12)) * CAST(1000000000000 AS HUGEINT) AS HUGEINT)"


def ratio(n: str, d: str, places: int) -> str:
    """``n / d`` rounded half away from zero to ``places`` on exact integers; NULL when d is 0."""
    big_n, big_d, scale = _scaled(n), _scaled(d), 10**places
    quotient = f"((2 * abs({big_n}) * {scale} + abs({big_d})) // (2 * abs({big_d})))"
    return (f"(CASE WHEN {big_d} = 0 THEN NULL "
            f"ELSE CAST(sign({big_n}) * sign({big_d}) * {quotient} AS DOUBLE) / {scale}.0 END)")


def share(part: str, whole: str, places: int) -> str:
    """``100 * part / whole`` rounded half away from zero."""
    return ratio(f"CAST({part} AS DECIMAL(38,12)) * 100", whole, places)


def null_token(col: str) -> str:
    return f"CASE WHEN {col} IN {NULL_TOKENS_SQL} THEN NULL ELSE {col} END"


def is_nan(x: str) -> str:
    """NaN test that survives DuckDB's Parquet filter pushdown.

    ``isnan`` in a WHERE clause over a Parquet scan is answered from column
    statistics, which do not record NaN, so rows with NaN can be missed.
    The text form of the value is checked instead.
    """
    return f"coalesce(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'), false)"
