"""Test secret spans against Python regexes, and the Markov models on unseen strings. All keys are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from plaintmart.llm import queries
from plaintmart.llm.markov import RandomnessModel
from plaintmart.llm.recipe import read_table
from plaintmart.llm.secret_scan import find_secrets, build_training_samples
from plaintmart.operators.frames import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted, stored_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

IDENTIFIERS = """getUserAccountBalance AbstractSingletonProxyFactoryBean MAX_RETRY_INTERVAL_SECONDS internationalization
    src/main/java/com/example/service release-notes-2024-03-15 read_configuration_file Donaudampfschifffahrt
    XMLHttpRequestUpload ------------------------ 2024/03/15/annual-report NumberFormatException""".split()


def expected_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    return [
        [span[:3] for span in row.secrets]
        for row in collect_sorted(find_secrets(documents(spark, texts), model))
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        build_training_samples(read_table(spark, sample_dir, "documents"))
    )


def test_reports_known_patterns_with_code_point_offsets(spark, model):
    rng = random.Random(0)
    key_names = ["ToKen", "to\u212aen", "api_key", "secret"]
    fragments = [
        *key_names,
        *"=:\"' \n😀é",
        "AKIA",
        "0123456789",
        "abcdef",
        "ABCDEFG",
        "x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmn",
        "😀 0123456789abcdef" * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]

    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, model, texts)
    ]

    assert actual == [expected_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ],
    ids=["base64", "capitals", "hex"],
)
def test_detects_unseen_random_keys_without_a_pattern(spark, model, alphabet):
    rng = random.Random(1)
    texts = [f"é key {''.join(rng.choices(alphabet, k=40))}." for _ in range(200)]
    assert collect_secret_spans(spark, model, texts).count([("random", 6, 46)]) >= 190


def test_ordinary_identifiers_are_not_flagged(spark, model):
    assert dict(
        zip(IDENTIFIERS, collect_secret_spans(spark, model, IDENTIFIERS), strict=True)
    ) == dict.fromkeys(IDENTIFIERS, [])


def test_pattern_match_is_not_also_reported_as_random(spark, model):
    assert collect_secret_spans(
        spark, model, ["password = 'q8Zr3LxT0vBn5KdW2mYp7HsC'"]
    ) == [[("assign", 12, 36)]]


def test_assigned_token_segments_are_not_reported_separately(spark, model):
    token = "q8Zr3LxT0vBn5KdW2mYp7HsC.Xk4Jw9QzV1bN6tGf8RyM3cLp.Hd7Wq2ZxK9vB4nTj6YmR1sFg"
    assert collect_secret_spans(spark, model, [f"token={token}"]) == [
        [("assign", 6, 80)]
    ]


def test_detects_key_after_long_path_prefix(spark, model):
    path = "services/incoming/notifications/channels/general/announcements/"
    texts = [f"{path}SCtDbxAlg3FmLYbbjSjRQHn8", f"{path}internationalization"]
    assert collect_secret_spans(spark, model, texts) == [
        [("random", 0, len(texts[0]))],
        [],
    ]


def test_markov_models_learn_from_training_labels(spark):
    def fit_and_score(samples: list[tuple]) -> list[float]:
        fitted_model = RandomnessModel.fit(
            create_dataframe(spark, {"text": "string", "is_random": "boolean"}, samples)
        )
        score_columns = [
            fitted_model.log_likelihood_ratio(lit(text))
            for text in ("xyxy", "abab", "")
        ]
        return list(spark.range(1).select(*score_columns).first())

    random_score, ordinary_score, empty_score = fit_and_score(
        [("xy" * 200, True), ("ab" * 200, False), (None, True), ("ab", None)]
    )
    assert random_score > empty_score == 0 > ordinary_score
    assert fit_and_score([("xy", True)]) == fit_and_score([]) == [0, 0, 0]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    expected = {
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "my_apikey':AKIAABCDEFGHIJKLMN": "assign:3:29,access:11:29",
        "passwd=token=abcdef secret:abcdefghijkl": "assign:0:19,assign:20:39",
        "password = abcdefghijk": "",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))

    rows = collect_sorted(queries.secret_spans(spark, str(tmp_path)))

    assert [(row.spans, row.base_sha256) for row in rows] == [
        (serialized_spans, hashlib.sha256(serialized_spans.encode()).hexdigest())
        for serialized_spans in expected.values()
    ]


def test_reports_sample_secrets_without_flagging_prose(spark, sample_dir):
    rows = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for document in stored_rows(sample_dir, "documents"):
        row, spans = rows[document["doc_id"]], expected_spans(
            document["text"], whole_matches=True
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized_spans.count(kind) for kind, *_ in SECRET_PATTERNS
        ]
