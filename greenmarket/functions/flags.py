"""Text cleaning and flags of sales lines and products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenmarket.functions.numeric import FACTOR, MEASURE, any_infinite, col_of, exact

# Text values that the landing files use for a missing value.
NULL_TOKENS = ("NULL", "null", "N/A", "")

# Category name (exact, untrimmed) to short slug; anything else is 'other'.
CATEGORY_SLUGS = {
    "Flower/Leaf Vegetables": "leafy",
    "Cabbage": "cabbage",
    "Aquatic Tuberous Vegetables": "aquatic",
    "Solanum": "solanum",
    "Capsicum": "capsicum",
    "Edible Mushroom": "mushroom",
}


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL where the text is exactly one of ``tokens``."""
    x = col_of(c)
    return F.when(~x.isin(*tokens), x)


def txn_type(sale_or_return: Column | str) -> Column:
    return F.lower(F.trim(col_of(sale_or_return)))


def txn_sign(txn: Column | str) -> Column:
    """-1 for a return, 1 for anything else, NULL included."""
    return F.when(col_of(txn) == "return", F.lit(-1)).otherwise(F.lit(1)).cast("int")


def has_discount(discount_yn: Column | str) -> Column:
    """True only for a flag reading YES in any case and padding."""
    return F.coalesce(F.upper(F.trim(col_of(discount_yn))) == "YES", F.lit(False))


def category_slug(category_name: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Slug of the untrimmed, case-sensitive category name."""
    mapping = CATEGORY_SLUGS if mapping is None else mapping
    name = col_of(category_name)
    expr = None
    for full, slug in mapping.items():
        expr = (F.when(name == full, F.lit(slug)) if expr is None
                else expr.when(name == full, F.lit(slug)))
    return F.lit("other") if expr is None else expr.otherwise(F.lit("other"))


def retention_factor(loss_rate_pct: Column | str) -> Column:
    """``1 - loss/100`` rounded to six places, as a double; not clamped, and infinite for an infinite loss."""
    loss = F.coalesce(exact(loss_rate_pct), F.lit(0).cast(MEASURE))
    return (F.when(any_infinite(loss_rate_pct), 1 - col_of(loss_rate_pct) / 100)
            .otherwise(F.round(F.lit(1) - loss / F.lit(100), 6).cast(FACTOR).cast("double")))
