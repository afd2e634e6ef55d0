"""Character-level Markov chains that distinguish random strings from identifiers, using built-in Spark functions."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lit,
    position,
    regexp_extract_all,
    transform,
)

from plaintmart.functions.arrays import let
from plaintmart.llm.frames import bounded_sample

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_CLASS_OF_STATE = [
    -1,
    *(index for index, members in enumerate(CHARACTER_CLASSES) for _ in members),
]

# Interpolation weight of the character-class estimate, so that unseen spellings don't score as random.
CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character bigram, in bits. Positive values favour a random string."""

    bits: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, max_samples: int = 1_000_000) -> RandomnessModel:
        """Fit the model on transition counts from at most ``max_samples`` rows of ``samples(text, is_random)``.

        Rows with nulls are dropped. If either label has no samples, all log-likelihood ratios are zero.
        """
        labelled_df = bounded_sample(
            samples.select("text", "is_random").dropna(), col("text"), max_samples
        )
        bigram_df = labelled_df.select(
            col("is_random").cast("boolean"), explode(_encode_transitions(col("text")))
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            bigram_df.groupBy(*bigram_df.columns).count().collect()
        ):
            counts[is_random][divmod(transition, _NUM_STATES)] = count
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        probs = zip(
            _estimate_transition_probabilities(counts[True]),
            _estimate_transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(
                round(math.log2(p_random / p_identifier), 3)
                for p_random, p_identifier in probs
            )
        )

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return the log-likelihood ratio, in bits, of ``text`` as a random string versus an identifier."""
        return aggregate(
            _encode_transitions(text),
            lit(0.0),
            lambda acc, transition: acc + self._table[transition],
        )

    @cached_property
    def _table(self) -> Column:
        return lit(np.array(self.bits))


def _encode_transitions(text: Column) -> Column:
    """Encode each character's (previous state, current state) transition as a single integer."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return let(
        transform(characters, lambda character: position(character, lit(ALPHABET))),
        encode_pairs,
    )


def _estimate_transition_probabilities(counts: Counter) -> list[float]:
    """Estimate each transition's probability given its source state. Rare states back off to their character class."""
    class_size = Counter(_CLASS_OF_STATE)
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        state_totals[src] += count
        class_counts[_CLASS_OF_STATE[src], _CLASS_OF_STATE[dst]] += count
        class_totals[_CLASS_OF_STATE[src]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_cls = _CLASS_OF_STATE[src]
        dst_cls = _CLASS_OF_STATE[dst]
        p_class = (
            (class_counts[src_cls, dst_cls] + 1)
            / (class_totals[src_cls] + len(class_size))
            / class_size[dst_cls]
        )
        p_state = (counts[src, dst] + _NUM_STATES * p_class) / (
            state_totals[src] + _NUM_STATES
        )
        return CLASS_WEIGHT * p_class + (1 - CLASS_WEIGHT) * p_state

    return [
        estimate_probability(src, dst)
        for src in range(_NUM_STATES)
        for dst in range(_NUM_STATES)
    ]
