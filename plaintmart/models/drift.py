"""Detect surrogate key drift between two builds, for consumers that stored keys from the earlier one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from plaintmart.models.dimensions import MEMBER_DIMENSIONS
from plaintmart.operators.frames import union_all
from plaintmart.operators.lookups import Lookup

_MEMBER_COLUMNS = ["dimension", "member", "sub_member"]


def detect_key_drift(
    old_dimensions: Mapping[str, Lookup], new_dimensions: Mapping[str, Lookup]
) -> DataFrame:
    """Return one row per dimension member in either build, with its old key, new key and ``change`` type."""
    change_type = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "removed")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("renumbered")
    )
    return (
        _union_members(old_dimensions, "old_key")
        .join(_union_members(new_dimensions, "new_key"), _MEMBER_COLUMNS, "full")
        .withColumn("change", change_type)
    )


def _union_members(dimensions: Mapping[str, Lookup], key_name: str) -> DataFrame:
    member_dfs = []
    for dimension in MEMBER_DIMENSIONS:
        member, sub_member = [*dimension.natural_key, lit("")][:2]
        member_df = dimensions[dimension.name].rows.select(
            lit(dimension.name), member, sub_member, dimension.key
        )
        member_dfs.append(member_df.toDF(*_MEMBER_COLUMNS, key_name))
    return union_all(member_dfs)
