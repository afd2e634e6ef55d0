"""Theme discovery for complaint narratives by clustering words that frequently co-occur.

Each word is linked to the more frequent word it is most strongly associated with, provided the association
is statistically significant. The links form trees, and each tree is a theme (density-peak clustering,
Rodriguez and Laio, Science 2014). The vocabulary is not capped and the data determine the number of themes,
so a small emerging theme appears as soon as it becomes significant.

Two words co-occur when they appear in the same narrative, at any distance. Counts are exact, so the cost
per narrative is quadratic in the number of its distinct words that also appear in other narratives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from plaintmart.functions.calendar import DayRange
from plaintmart.functions.words import stop_words
from plaintmart.operators.frames import count_by, named, repartition_small_scan
from plaintmart.operators.lookups import Lookup
from plaintmart.operators.ranking import top_n_per_group
from plaintmart.session import checkpoint

# Minimum ratio of observed to expected co-occurrences required to link two words.
MIN_LIFT = 2.0

# Family-wise error rate: the probability that at least one link is spurious.
FALSE_LINK_PROBABILITY = 0.05

_TERMS_SHOWN = 8
_GROUP_KEYS = ["product_category", "quarter_start"]


def discover_themes(enriched: DataFrame, calendar: DayRange) -> DataFrame:
    """Return one row per theme, category and quarter in which the theme's words occur.

    Each ``theme`` is named after its most frequent word, and ``terms`` lists its top words. ``mentions``
    counts its words, each at most once per narrative. ``weight`` is its share of all mentions in that category
    and quarter. Narratives outside ``calendar`` still contribute to the clustering and get a null quarter.
    """
    quarter = when(
        calendar.covers("date_received"), trunc("date_received", "quarter")
    ).alias("quarter_start")
    texts = repartition_small_scan(
        enriched.filter("has_narrative").select(
            "product_category", quarter, "consumer_complaint_narrative"
        )
    )
    words = regexp_extract_all(
        lower("consumer_complaint_narrative"), lit(r"\p{L}{3,}+"), 0
    )
    narrative_cols = named(
        narrative=monotonically_increasing_id(), words=array_except(words, stop_words())
    )
    narratives = checkpoint(texts.select(*_GROUP_KEYS, *narrative_cols)).withColumn(
        "others", size("words") - 1
    )

    # Append a null sentinel word to every narrative, so the same aggregation also counts narratives.
    occurrences = narratives.withColumn(
        "word", explode_outer(array_append("words", None))
    )
    counts = checkpoint(
        occurrences.groupBy(*_GROUP_KEYS, "word").agg(
            *named(uses=count("*"), met=F.sum("others"))
        )
    )
    totals = (
        counts.filter(isnotnull("word"))
        .groupBy("word")
        .agg(*named(used=F.sum("uses"), met=F.sum("met")))
    )
    word_stats = Lookup.measured(
        totals.withColumn("id", monotonically_increasing_id()), "word"
    )
    theme_words = _resolve_roots(
        _link_to_parent_words(_count_cooccurrences(occurrences, word_stats), word_stats)
    )

    top_words = top_n_per_group(
        theme_words, ["theme"], [desc("used"), desc("word")], _TERMS_SHOWN
    )
    sorted_words = sort_array(collect_list(struct("position", "word"))).word
    terms = top_words.groupBy("theme").agg(
        array_join(sorted_words, ", ").alias("terms")
    )
    narrative_counts = (
        counts.filter(isnull("word"))
        .drop("word", "met")
        .toDF("category", "quarter", "narratives")
    )
    same_group = (col("product_category") == col("category")) & col(
        "quarter_start"
    ).eqNullSafe(col("quarter"))
    weight = col("mentions") / F.sum("mentions").over(Window.partitionBy(*_GROUP_KEYS))
    return (
        counts.join(theme_words, "word")
        .groupBy("theme", *_GROUP_KEYS)
        .agg(F.sum("uses").alias("mentions"))
        .join(terms, "theme")
        .join(narrative_counts, same_group)
        .select(
            "theme",
            "terms",
            *_GROUP_KEYS,
            "narratives",
            "mentions",
            weight.alias("weight"),
        )
    )


def _count_cooccurrences(occurrences: DataFrame, word_stats: Lookup) -> DataFrame:
    """Count the narratives (``together``) containing both a word (``id``) and a more frequent word (``other_id``).

    On a frequency tie, the word that sorts later counts as more frequent. A link requires at least two
    co-occurrences, so words that appear in only one narrative are dropped before pairing.
    """
    recurring = occurrences.join(word_stats.for_join(), "word").filter(col("used") > 1)
    rarest_first = sort_array(collect_list(struct("used", "word", "id"))).id
    narratives = recurring.groupBy("narrative").agg(rarest_first.alias("ids"))
    exploded = narratives.select("ids", posexplode_outer("ids").alias("place", "id"))
    pairs = exploded.select(
        "id", explode(F.slice("ids", col("place") + 2, size("ids"))).alias("other_id")
    )
    return count_by(pairs, "id", "other_id", name="together")


def _link_to_parent_words(cooccurrences: DataFrame, word_stats: Lookup) -> DataFrame:
    """Return each linked ``word`` with its document frequency (``used``) and its parent word (``theme``).

    A root word is its own parent.
    """
    [(vocab_size, total_occurrences)] = word_stats.rows.select(
        count("*"), F.sum("used")
    ).collect()

    observed = col("together")
    # Under independence, co-occurrences follow overall word frequencies, so narrative length alone creates no links.
    expected = col("met") * try_divide(
        "other_used", lit(total_occurrences or 0) - col("used")
    )
    # Chernoff bound on the Poisson tail. The threshold is Bonferroni-corrected for the number of possible pairs.
    significance = observed * log(observed / expected) - (observed - expected)
    candidates = (
        cooccurrences.filter(observed > 1)
        .join(word_stats.for_join(), "id")
        .join(
            word_stats.for_join().drop("met").toDF("other", "other_used", "other_id"),
            "other_id",
        )
        .filter(
            (observed >= MIN_LIFT * expected)
            & (significance >= log(lit(vocab_size**2 / FALSE_LINK_PROBABILITY)))
        )
    )
    links = top_n_per_group(candidates, ["word"], [significance.desc(), "other"], 1)
    endpoints = expr(
        "stack(2, word, used, other, other, other_used, NULL) AS (word, used, theme)"
    )
    grouped_words = links.select(endpoints).groupBy("word", "used")
    return checkpoint(
        grouped_words.agg(coalesce(F.max("theme"), "word").alias("theme"))
    )


def _resolve_roots(theme_words: DataFrame) -> DataFrame:
    """Resolve each word's ``theme`` to its tree's root by pointer jumping, doubling the distance per iteration."""
    while True:
        parents = theme_words.select(
            col("word").alias("theme"), col("theme").alias("above")
        )
        with_grandparents = checkpoint(theme_words.join(parents, "theme"))
        if with_grandparents.filter("above != theme").isEmpty():
            return theme_words
        theme_words = with_grandparents.select(
            "word", "used", col("above").alias("theme")
        )
