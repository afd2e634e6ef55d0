"""Byte-level suffix automata (Blumer et al., 1985), packed for vectorised parsing of many texts.

The transition table is a flat array. A state is an offset into it, and its transition on byte ``b`` is stored at
``state + b`` as ``next state << 8 | b``. An entry with a different low byte belongs to another state. Byte 0
is reserved for padding. The array is a few times as long as the reference, so it fits in the CPU cache.
"""

from __future__ import annotations

import numpy as np


def build_automaton(reference: bytes) -> np.ndarray:
    """Build a packed automaton that, starting from state 0, accepts exactly the substrings of ``reference``."""
    transitions = _build_transitions(reference.replace(b"\0", b" "))
    offsets = _compute_state_offsets(transitions)
    table = np.zeros(max(offsets) + 256, np.uint32)
    for offset, state_transitions in zip(offsets, transitions, strict=True):
        for byte, target in state_transitions.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return table


def count_phrases(table: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of ``segments``, using greedy longest matches against the reference.

    Columns are zero-padded at the end. A byte missing from the reference counts as one phrase.
    """
    # The last offset is a dead state with no transitions. Bytes missing from the reference lead to it.
    dead_state = len(table) - 256
    restart_states = np.where(
        table[:256] & 255 == np.arange(256), table[:256] >> 8, dead_state
    ).astype(np.uint32)
    state = np.full(segments.shape[1], dead_state, np.uint32)
    phrase_counts = np.zeros(segments.shape[1], np.uint32)
    for input_bytes in segments:
        transition = table.take(state + input_bytes, mode="wrap")
        is_mismatch = transition.astype(np.uint8) != input_bytes
        state = (transition >> 8) * ~is_mismatch + restart_states.take(
            input_bytes, mode="wrap"
        ) * is_mismatch
        phrase_counts += is_mismatch & (input_bytes > 0)
    return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction with suffix links."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def _compute_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign unique offsets so that no transitions collide, with the start state first and the dead state last."""
    offsets, occupied, offset = [0] * len(transitions), set(), 0
    states_by_out_degree = sorted(
        range(1, len(transitions)),
        key=lambda state: (
            -len(transitions[state]),
            min(transitions[state], default=0),
        ),
    )
    for state in [0, *states_by_out_degree]:
        while any(offset + byte in occupied for byte in transitions[state]):
            offset += 1
        occupied.update(offset + byte for byte in transitions[state])
        offsets[state] = offset
        offset += 1
    return offsets
