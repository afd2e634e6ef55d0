"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join.

A URL's lookup keys combine a host suffix with a path prefix, at the lengths that occur in the rules.
One cascade, built over all keys in the corpus, tests exactly which keys are rules. A second, built over the
rules, tests which of those block. Pages are never shuffled, so a hot host causes no skew.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from plaintmart.llm.cascade import BloomFilterCascade
from plaintmart.llm.frames import settle, temp_column_name, with_fields
from plaintmart.operators.frames import named
from plaintmart.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Cascades are embedded in the query plan, at under ten bytes per rule. Larger rule sets take multiple passes.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Match each ``url`` against ``rules(host, path, verdict)`` and add ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path extends from the host to the query or
    fragment. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    (host plus path) sets the verdict; blocking takes precedence in ties and conflicts. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A rule without a path matches every path, one without a
    host or verdict is ignored, and any verdict other than ``allow`` blocks.
    """
    parsed_pages = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    page_count = parsed_pages.count()
    rule_keys, rule_count = settle(_build_rule_keys(rules))
    pass_count = max(1, math.ceil(rule_count / rules_per_pass))

    best_rule_col = temp_column_name()
    evaluated_pages = parsed_pages.withColumn(best_rule_col, lit(None))
    for pass_index in range(pass_count):
        cascades = _RuleCascades.of(
            rule_keys.filter(pmod(xxhash64("key"), pass_count) == pass_index),
            parsed_pages,
            page_count,
        )
        evaluated_pages = (
            checkpoint(evaluated_pages) if pass_index else evaluated_pages
        ).withColumn(best_rule_col, greatest(best_rule_col, cascades.best_rule()))

    best_rule = col(best_rule_col)
    fields = {
        "rule": best_rule.key,
        "verdict": when(best_rule.blocks, BLOCK)
        .when(~best_rule.blocks, ALLOW)
        .otherwise(default),
    }
    return with_fields(evaluated_pages, struct(*named(**fields)), fields).drop(
        best_rule_col
    )


@dataclass(frozen=True)
class _RuleCascades:
    keys_of_url: Column
    is_rule: BloomFilterCascade
    blocks: BloomFilterCascade

    @classmethod
    def of(
        cls, rules: DataFrame, parsed_pages: DataFrame, page_count: int
    ) -> _RuleCascades:
        shapes = (
            rules.select(to_json(struct("labels", "path_length"))).distinct().collect()
        )
        shapes_json = "[" + ",".join(shape for (shape,) in shapes) + "]"
        keys = transform(
            from_json(lit(shapes_json), "array<struct<labels: int, path_length: int>>"),
            _key,
        )
        candidate_keys = parsed_pages.select(explode(keys).alias("key"))
        is_rule = BloomFilterCascade.of(rules, candidate_keys, page_count * len(shapes))
        return cls(
            keys,
            is_rule,
            BloomFilterCascade.of(rules.filter("blocks"), rules, rules.count()),
        )

    def best_rule(self) -> Column:
        def build_sort_key(key: Column) -> Column:
            return struct(
                *named(length=length(key), blocks=self.blocks.holds(key), key=key)
            )

        return array_max(
            transform(
                F.filter(self.keys_of_url, lambda key: self.is_rule.holds(key)),
                build_sort_key,
            )
        )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule with its ``key``, shape (host label count, path length) and ``blocks`` flag."""
    host = _ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    group_cols = named(
        key=concat(host, path),
        labels=size(split(host, r"\.")),
        path_length=length(path),
    )
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    return valid_rules.groupBy(*group_cols).agg(
        F.max(col("verdict") != ALLOW).alias("blocks")
    )


def _key(shape: Column) -> Column:
    suffix = call_function("substring_index", col("host"), lit("."), -shape.labels)
    return concat(suffix, left("path", shape.path_length))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
