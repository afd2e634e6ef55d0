"""Test lossless round trips of grammars, tokenizer IDs and complete token stores."""

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaintmart.llm import queries
from plaintmart.llm.grammar import MIN_PAIR_COUNT, Grammar
from plaintmart.llm.recipe import TRAINING_TOKENIZER, tokenizer_file
from plaintmart.llm.token_shards import (
    read_documents,
    read_token_range,
    write_token_store,
)
from plaintmart.llm.vocabularies import load_vocabulary
from plaintmart.operators.frames import create_dataframe
from tests.builders import list_parquet_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    stored_rows,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TRAINING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), max_size=80),
    st.integers(1, 9),
    *[st.integers(0, 99)] * 2,
)
def test_serialized_grammar_decodes_any_range_exactly(pattern, repeats, start, stop):
    tokens = pattern * repeats
    grammar = Grammar.from_bytes(Grammar.of(np.array(tokens, np.uint32)).to_bytes())
    assert grammar.decode().tolist() == tokens
    assert grammar.decode(start, stop).tolist() == tokens[start:stop]
    assert max(Counter(pairwise(grammar.symbols)).values(), default=0) < MIN_PAIR_COUNT


def test_merges_most_frequent_pair_first_and_nests_rules_for_repeats():
    grammar = Grammar.of(np.array([7, 8, 9] * 4 + [8, 9], np.uint32))
    assert (grammar.rules.T.tolist(), grammar.lengths.tolist()) == (
        [[1, 2], [0, 3]],
        [2, 3],
    )
    assert grammar.symbols.tolist() == [4, 4, 4, 4, 3]
    assert len(Grammar.of(np.full(1_000_000, 5, np.uint32)).to_bytes()) < 200


def test_rejects_corrupted_grammar():
    serialized = Grammar.of(np.arange(100, dtype=np.uint32)).to_bytes()
    # Deliberately corrupted.
    for corrupted in (serialized[:-1], b"JUNK" + serialized[4:], b""):
        with pytest.raises(ValueError, match="token grammar"):
            Grammar.from_bytes(corrupted)


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    characters = " \n\t\r.,!_'\x00\x1c\x85\u00a0\u2003\u3000éßя中क😀1½As"
    fragments = [*characters, "  ", " the", "'ll", "e\u0301", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    vocabulary = load_vocabulary(tokenizer_file(name), memory_bytes=50_000)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    for _ in range(2):
        ids, offsets = vocabulary.encode_texts(pa.array(texts))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_reads_documents_and_token_ranges_across_partitions_and_shards(
    spark, configure, tmp_path, encode
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(150)),
    ]
    rows = [
        (None, "no id"),
        *((3 * i - 9, text) for i, text in enumerate(texts)),
        *[(999, "twice")] * 2,
    ]
    docs_df = create_dataframe(
        spark, {"doc_id": "bigint", "text": "string"}, rng.sample(rows, len(rows))
    )
    path = str(tmp_path / "store")
    expected = [encode(text) for _, text in rows]

    write_token_store(
        docs_df, path, tokenizer_file(TRAINING_TOKENIZER), end_id=2, shard_tokens=400
    )

    stored_docs = collect_sorted(read_documents(spark, path), "start")
    assert [row.doc_id for row in stored_docs] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in stored_docs] == expected
    assert [row.start + row.n_tokens for row in stored_docs] == list(
        accumulate(map(len, expected))
    )
    assert collect_sorted(read_documents(spark, path, [999, 60, 61]), "start") == [
        r for r in stored_docs if r.doc_id in (60, 999)
    ]
    assert read_documents(spark, path, []).isEmpty()

    start = stored_docs[20].start + 1
    chunks = collect_sorted(read_token_range(spark, path, start, start + 3000), "start")
    assert (
        unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
        == sum(expected, [])[start : start + 3000]
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(docs_df, path, tokenizer_file(TRAINING_TOKENIZER), end_id=2)


def test_sample_store_is_lossless_and_uses_under_two_bytes_per_token(
    spark, sample_dir, tmp_path, encode
):
    index = collect_sorted(queries.token_store_index(spark, sample_dir, str(tmp_path)))
    start = 0
    for row, document in zip(index, stored_rows(sample_dir, "documents"), strict=True):
        ids = np.array(encode(document["text"]), "<u4")
        assert tuple(row) == (document["doc_id"], start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path)) < 1.6 * start
    )
