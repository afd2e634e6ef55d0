"""License detection by template matching. The scan does not shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plaintmart.llm.arrays import to_list_array, parent_indices, to_struct_array
from plaintmart.llm.license_templates import (
    LICENSE_TEMPLATES,
    MENTION,
    NOTICE,
    OPENING,
    TERMS,
    LicenseTemplate,
)
from plaintmart.llm.tasks import with_text_fields
from plaintmart.llm.templates import Automaton
from plaintmart.llm.words import ALPHANUMERIC

# Confidence that the license applies to the text, by match kind.
CONFIDENCE_BY_KIND = {MENTION: 0.5, OPENING: 0.6, NOTICE: 0.9, TERMS: 1.0}

_FIELDS = {
    "n_words": "bigint",
    "licenses": "array<struct<first_word: bigint, end_word: bigint, label: string, kind: string, score: double>>",
}


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all exact matches of a template's required words in ``text``.

    Each match has ``first_word`` and ``end_word`` (zero-based, end exclusive), the template's ``label`` and ``kind``,
    and a ``score``: the kind's confidence times the fraction of matched words outside placeholders. Matches
    are sorted by position and may overlap. Null and empty texts have no words and no licenses.
    """
    automata = [Automaton.compile(template.wording) for template in templates]
    return with_text_fields(
        docs,
        "text",
        _FIELDS,
        lambda texts: _match_templates(texts, templates, automata),
    )


def _match_templates(
    texts: pa.Array, templates: Sequence[LicenseTemplate], automata: Sequence[Automaton]
) -> pa.StructArray:
    words = ALPHANUMERIC.split(texts)
    template_words = list(
        {transition.word for automaton in automata for transition in automaton.moves}
        - {None}
    )
    word_ids = pc.index_in(
        pa.array(template_words, pa.large_binary()), words.vocabulary
    ).fill_null(-1)
    word_to_id = dict(zip(template_words, word_ids.to_pylist(), strict=True))

    # An optional prefix lets one occurrence match from several starts. Deduplicate by end position, keeping the first.
    template_spans = [automaton.run(words, word_to_id) for automaton in automata]
    template_spans = [
        spans[:, np.unique(spans[1], return_index=True)[1]] for spans in template_spans
    ]
    spans = np.vstack(
        (
            np.hstack(template_spans),
            parent_indices([spans.shape[1] for spans in template_spans]),
        )
    )
    start, stop, literal_count, template_idx = spans[
        :, np.argsort(spans[0], kind="stable")
    ]

    text_idx = np.searchsorted(words.bounds, start, side="right") - 1
    labels, kinds, _ = zip(*templates, strict=True)
    matches = to_struct_array(
        first_word=start - words.bounds[text_idx],
        end_word=stop - words.bounds[text_idx],
        label=pa.array(labels).take(template_idx),
        kind=pa.array(kinds).take(template_idx),
        score=np.array([CONFIDENCE_BY_KIND[kind] for kind in kinds])[template_idx]
        * (literal_count / (stop - start)),
    )
    return to_struct_array(
        n_words=words.counts, licenses=to_list_array(matches, text_idx, len(texts))
    )
