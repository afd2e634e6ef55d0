"""Text templates with optional sections and placeholders, compiled into word-level automata.

The markup has two constructs. ``[wording]`` is optional and can be nested. ``{name}`` matches up to
``DEFAULT_PLACEHOLDER_WORDS`` arbitrary words, and ``{name:3}`` up to three. All other words are mandatory.
Case, punctuation and line breaks are ignored, so a notice matches inside any comment syntax.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plaintmart.llm.arrays import TokenizedTexts, parent_indices, concat_ranges
from plaintmart.llm.words import ALPHANUMERIC

DEFAULT_PLACEHOLDER_WORDS = 12

_MARKUP_PATTERN = re.compile(
    rf"\{{[a-z ]+(?::(?P<limit>\d+))?\}}|[][{{}}]|{ALPHANUMERIC.letters}+"
)


class Transition(NamedTuple):
    """A state transition that consumes ``word``, or up to ``any_words`` arbitrary words if ``word`` is None."""

    word: bytes | None
    any_words: int = 0


@dataclass(frozen=True)
class Automaton:
    """An NFA where ``moves[i]`` links state ``i`` to ``i + 1``. ``skips`` are epsilon transitions over optional sections."""

    moves: tuple[Transition, ...]
    skips: tuple[tuple[int, int], ...]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Compile ``template``. Raises ValueError if its markup is unbalanced or it has no mandatory word."""
        transitions = []
        skips = []
        open_sections = []
        has_mandatory_word = False
        for token in _MARKUP_PATTERN.finditer(template):
            if token[0] == "[":
                open_sections.append(len(transitions))
            elif token[0] == "]" and open_sections:
                skips.append((open_sections.pop(), len(transitions)))
            elif token[0] in ("]", "{", "}"):
                raise ValueError(
                    f"A stray {token[0]} stands at position {token.start()} of {template!r}."
                )
            elif token[0].startswith("{"):
                transitions.append(
                    Transition(None, int(token["limit"] or DEFAULT_PLACEHOLDER_WORDS))
                )
            else:
                transitions.append(Transition(token[0].encode().lower()))
                has_mandatory_word |= not open_sections
        if open_sections or not has_mandatory_word:
            raise ValueError(
                f"A template closes its regions and has a mandatory word, unlike {template!r}."
            )
        return cls(tuple(transitions), tuple(skips))

    def run(self, words: TokenizedTexts, word_to_id: Mapping[bytes, int]) -> np.ndarray:
        """Return rows of start, stop and literal word count, with one column per position where a match starts.

        There are no backward transitions, so each state is visited once, with the partial matches of all texts that
        reach it. Among matches with the same start, keep the one with the most literal words, then the shortest.
        """
        pending_runs: dict[int, list[np.ndarray]] = {}
        runs = self._starts(words, word_to_id)
        for state, transition in enumerate(self.moves):
            if not runs.size and not pending_runs:
                break
            for target in (
                target for source, target in self.skips if source == state < target
            ):
                pending_runs.setdefault(target, []).append(runs)
            runs = _apply_transition(runs, transition, words, word_to_id)
            if transition.word is None or state + 1 in pending_runs:
                runs = _select_best_runs(
                    np.hstack([runs, *pending_runs.pop(state + 1, [])]), by_stop=True
                )
        return _select_best_runs(runs, by_stop=False)

    def _starts(
        self, words: TokenizedTexts, word_to_id: Mapping[bytes, int]
    ) -> np.ndarray:
        initial_states = {0}
        for source, target in sorted(self.skips):
            if source in initial_states:
                initial_states.add(target)
        is_candidate_start = np.zeros(len(words.ids), bool)
        for word in {self.moves[state].word for state in initial_states}:
            is_candidate_start |= (
                True if word is None else words.ids == word_to_id.get(word, -1)
            )
        starts = np.flatnonzero(is_candidate_start)
        return np.stack((starts, starts, np.zeros_like(starts)))


def _apply_transition(
    runs: np.ndarray,
    transition: Transition,
    words: TokenizedTexts,
    word_to_id: Mapping[bytes, int],
) -> np.ndarray:
    start, stop, _ = runs
    remaining_words = (
        words.bounds[np.searchsorted(words.bounds, start, side="right")] - stop
    )
    if transition.word is None:
        branch_counts = np.minimum(remaining_words, transition.any_words) + 1
        runs = runs[:, parent_indices(branch_counts)]
        runs[1] = concat_ranges(stop, branch_counts)
        return runs
    runs = runs[:, remaining_words > 0]
    return runs[:, words.ids[runs[1]] == word_to_id.get(transition.word, -1)] + [
        [0],
        [1],
        [1],
    ]


def _select_best_runs(runs: np.ndarray, by_stop: bool) -> np.ndarray:
    """Keep the best run per start, or per (start, stop) pair if ``by_stop`` is set."""
    start, stop, literal_count = runs
    key = start * (stop.max(initial=0) + 1) + stop if by_stop else start
    order = np.lexsort((stop, -literal_count, key))
    return runs[:, order[np.unique(key[order], return_index=True)[1]]]
