"""Company timeliness, adjusted for product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from plaintmart.functions.parsing import all_non_empty
from plaintmart.operators.effects import fit_regularised_effects

# Shrinkage prior: each company is scored as if it had this many extra complaints with the average outcome.
PRIOR_COMPLAINTS = 20.0


def compute_adjusted_timeliness(
    staged: DataFrame, prior_complaints: float = PRIOR_COMPLAINTS
) -> DataFrame:
    """Return each company's raw timely response rate and its adjusted rate (overall rate plus company effect)."""
    company_product_counts = (
        staged.filter(all_non_empty("company", "product"))
        .groupBy(col("company").alias("unit"), col("product").alias("level"))
        .agg(count("*").alias("n"), count_if("timely_response").alias("total"))
    )
    company_effects = fit_regularised_effects(company_product_counts, prior_complaints)
    overall_rate = company_effects.select(F.sum("total") / F.sum("n")).scalar()
    return company_effects.select(
        col("unit").alias("company"),
        col("n").alias("complaint_count"),
        (col("total") / col("n")).alias("timely_rate"),
        (overall_rate + col("effect")).alias("adjusted_rate"),
    )
