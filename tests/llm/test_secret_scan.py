import base64
import hashlib
import random
import string
import uuid

import pytest

from tests.llm.texts import prose, table, with_conflicting_columns
from tourlake.llm.secret_scan import redact_secrets, scan_secrets

# All keys and passwords in this file are fake test values.
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
HEX_TOKEN = "0123456789abcdef01234567"
HIGH_ENTROPY_TOKEN = "xK9vQ2mZ7pL4wR8tY3nB6cJ1"


def spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    scanned_df = scan_secrets(table(spark, list(enumerate(texts)))).orderBy("doc_id")
    return [list(map(tuple, row.secrets)) for row in scanned_df.collect()]


def test_pattern_spans_use_code_point_offsets(spark):
    cases = {
        None: [],
        "": [],
        "😀 PassWord = 'hunter22'": [("assign", 2, 22)],
        '"api_key":"abcdef" apikey=12345': [("assign", 1, 17)],
        "token=token:abcdef": [],
        "to\N{KELVIN SIGN}en=abcdef secret=\tabcdef": [],
        f"{ACCESS_KEY_ID} {ACCESS_KEY_ID[:-1]}": [("access", 0, 20)],
        f"{HEX_TOKEN} {HEX_TOKEN[:-1]}": [("hex", 0, 24)],
        f"secret: {HEX_TOKEN}": [("assign", 0, 32), ("hex", 8, 32)],
        f"key {HIGH_ENTROPY_TOKEN}, token={HIGH_ENTROPY_TOKEN}": [
            ("random", 4, 28),
            ("assign", 30, 60),
        ],
        "word " * 200_000 + HIGH_ENTROPY_TOKEN: [("random", 1_000_000, 1_000_024)],
        "zZ9" * 100_000: [("random", 0, 300_000)],
    }
    assert spans(spark, list(cases)) == list(cases.values())


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(9)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(200)
    ]
    non_secrets = [
        hashlib.sha256(b"a").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"a").digest()).decode(),
        f"/var/lib/{uuid.UUID(int=rng.getrandbits(128))}/data",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseHeaders2 MAX_CONNECTIONS_PER_HOST",
        "2026-01-18_12-30-00_0001 123456789012345678901 Donaudampfschifffahrtsgesellschaft",
        "convertUtf8ToBase64String x86_64-unknown-linux-gnu",
        prose(rng, 200),
    ]
    results = spans(spark, [f"see {text} there" for text in keys + non_secrets])
    assert (
        sum(
            doc_spans == [("random", 4, 4 + len(key))]
            for key, doc_spans in zip(keys, results)
        )
        >= 195
    )
    assert results[len(keys) :] == [[]] * len(non_secrets)


def test_distinguishes_single_case_keys_from_long_words(spark):
    rng = random.Random(4)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase] * 100
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48))) for alphabet in alphabets
    ]
    long_words = [
        "kraftfahrzeughaftpflichtversicherung",
        "INTERNATIONALIZATION",
        "anticonstitutionnellement",
    ]
    long_words += ["k" * 40, "z" * 21, "ACGTTGCAAGTCGATCGGATCTAGC"]
    results = spans(spark, keys + long_words)
    assert (
        sum(
            doc_spans == [("random", 0, len(key))]
            for key, doc_spans in zip(keys, results)
        )
        >= 190
    )
    assert results[len(keys) :] == [[]] * len(long_words)


def test_preserves_rows_and_columns_and_redacts_secrets(spark):
    rows = [(1, f"é secret: {HEX_TOKEN} and {HIGH_ENTROPY_TOKEN}.")] * 2 + [
        (None, "clean"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "secrets", "start")
    scanned_df = scan_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    redacted = [
        row[0]
        for row in scanned_df.orderBy("doc_id").select(redact_secrets()).collect()
    ]
    assert redacted == [
        "clean",
        "é [secret] and [secret].",
        "é [secret] and [secret].",
        None,
    ]
    assert scan_secrets(table(spark, [])).collect() == []


def test_scan_handles_invalid_utf8(spark):
    docs_df = spark.sql("SELECT concat(CAST(X'FF' AS string), ' token=abcdef') AS text")
    assert scan_secrets(docs_df).select("secrets").first().secrets == [
        ("assign", 2, 14)
    ]


def test_missing_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        scan_secrets(table(spark, []))
