"""Product categories, assigned by ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, explode, expr, lit

# Keywords for each category, in order of precedence.
CATEGORY_KEYWORDS = {
    "Lending": ("mortgage", "loan", "payday", "student", "vehicle"),
    "Cards": ("credit card", "prepaid"),
    "Banking": ("checking", "saving", "money transfer", "bank"),
    "Debt": ("debt", "credit reporting", "credit repair"),
}
OTHER_CATEGORY = "Other"
CATEGORIES = (*CATEGORY_KEYWORDS, OTHER_CATEGORY)


def _keyword_sql(product: str, category: str) -> str:
    return " OR ".join(
        f"contains(lower({product}), '{keyword}')"
        for keyword in CATEGORY_KEYWORDS[category]
    )


def category_sql(product: str) -> str:
    """Return the SQL expression for ``category_of``, which the published enriched view also needs."""
    when_clauses = " ".join(
        f"WHEN {_keyword_sql(product, category)} THEN '{category}'"
        for category in CATEGORY_KEYWORDS
    )
    return f"CASE {when_clauses} ELSE '{OTHER_CATEGORY}' END"


def category_of(product: str) -> Column:
    """Return the first category with a keyword in ``product`` (case-insensitive), or Other if unmatched or null."""
    return expr(category_sql(product))


def has_category_keyword(product: str, category: str) -> Column:
    """Check whether ``product`` contains a keyword of ``category``, regardless of category precedence."""
    return expr(_keyword_sql(product, category))


def explode_categories() -> Column:
    """Explode to one row per category, aliased as ``product_category``."""
    return explode(lit(list(CATEGORIES))).alias("product_category")


def counts_by_category() -> dict[str, Column]:
    """Return a row count aggregate for each ``product_category``, keyed by lowercase category name."""
    return {
        category.lower(): count_if(col("product_category") == category)
        for category in CATEGORIES
    }
