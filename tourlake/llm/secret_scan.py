"""Detect secrets using known regex patterns and a token-efficiency check for random strings.

A byte-pair encoding (BPE) vocabulary has long tokens for fragments of words and code, but needs nearly one token per
character for a random string. A long contiguous string with few characters per token is therefore reported, unless it
matches a known digest or identifier format.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import to_valid_utf8

# Sort order for spans with the same start offset. The last kind comes from the token-efficiency check.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

# A credential assignment with a value of six or more characters, a cloud access key ID, and a long hexadecimal string.
_PATTERNS = (
    re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
    ),
    re.compile(r"AKIA[A-Z0-9]{16,}"),
    re.compile(r"[0-9a-f]{24,}"),
)
_MIN_VALUE_LENGTH = 6

_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's pre-tokenization pattern, applied before BPE merges.
_TOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a piece, so longer strings are encoded in chunks of this many characters.
_ENCODE_CHUNK_SIZE = 1024

# Allowlist of strings that tokenize poorly but are not secrets: hex digests of standard lengths, algorithm-prefixed
# digests, UUIDs, ULIDs, numbers, dates, and word-based names such as paths, snake_case and camelCase.
_WORD_PATTERN = r"(?:[a-z]+|[A-Z]+|[A-Za-z][a-z]*(?:[A-Z]{1,5}[a-z]{2,})+|[A-Z][a-z]+)"
_NAME_PART_PATTERN = re.compile(rf"{_WORD_PATTERN}?[0-9]*")
_KNOWN_FORMAT_PATTERN = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha256|sha384|sha512)[-=].+"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?-i:0[0-9A-HJKMNP-TV-Z]{25})",
    re.I,
)
_SEPARATOR_PATTERN = re.compile(r"[+/_=-]")
# A long run of same-case letters may be a compound word or a key. A regex cannot tell which, but token efficiency can.
_LONG_RUN_PATTERN = re.compile(r"[a-z]{20}|[A-Z]{20}")
# Runs with fewer distinct letters count as padding, elongated words or gene sequences, even if they tokenize poorly.
_MIN_KEY_LETTERS = 8


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    vocabulary: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Scan the full text and add a ``secrets`` column of (``kind``, ``start``, ``end``), sorted by start and kind.

    Offsets are zero-based code point positions, and the end is exclusive. Each pattern yields its leftmost
    non-overlapping matches; an assignment's span includes the variable name. A ``random`` span is a run of at least
    ``min_length`` base64 characters with fewer than ``max_chars_per_token`` characters per token that is not already
    contained in a pattern match.

    ``vocabulary`` is the path of a tiktoken rank file, by default under ``TOKENIZER_DIR``. It is read on the driver and
    broadcast to the executors. Null or empty text has no spans. Rows are scanned independently and not deduplicated.
    An existing ``secrets`` column is overwritten; all other columns are preserved.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a vocabulary, or set TOKENIZER_DIR to the folder that holds {_VOCABULARY_FILE}."
        )
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE))
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(broadcast_ranks.value)
        candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length:d},}}={{0,2}}")
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )

        def is_random(candidate: str) -> bool:
            return (
                not is_known_format(candidate)
                and chars_per_token(candidate, encoding) < max_chars_per_token
            )

        for texts in batches:
            yield pa.array(
                [
                    find_spans(value.as_py(), candidate_pattern, is_random)
                    for value in texts
                ],
                pa.list_(span_type),
            )

    return docs.withColumn("secrets", scan(to_valid_utf8(text)))


def redact_secrets(
    text: str = "text", secrets: str = "secrets", placeholder: str = "[secret]"
) -> Column:
    """Replace each span found by ``scan_secrets`` with ``placeholder``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.col(text).substr(acc["end"] + 1, span["start"] - acc["end"])
        extended_parts = F.concat(
            acc["parts"], F.array(preceding_text, F.lit(placeholder))
        )
        parts = F.when(span["start"] >= acc["end"], extended_parts).otherwise(
            acc["parts"]
        )
        return F.struct(
            parts.alias("parts"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.expr(
        "CAST(struct(array(), 0) AS struct<parts: array<string>, end: int>)"
    )
    return F.aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: F.concat(
            F.array_join(acc["parts"], ""), F.substr(text, acc["end"] + 1)
        ),
    )


def find_spans(
    text: str, candidate_pattern: re.Pattern, is_random: Callable[[str], bool]
) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), kind_index, match.end())
        for kind_index, pattern in enumerate((*_PATTERNS, candidate_pattern))
        for match in pattern.finditer(text)
        if len(match[match.lastindex or 0]) >= _MIN_VALUE_LENGTH
    ]
    spans, max_end = [], 0
    for start, kind_index, end in sorted(matches):
        if kind_index < len(_PATTERNS) or (
            end > max_end and is_random(text[start:end])
        ):
            spans.append((KINDS[kind_index], start, end))
            max_end = max(max_end, end)
    return spans


def is_known_format(candidate: str) -> bool:
    """Check whether a string is a digest, an identifier, or a name or path built from those and ordinary words."""
    return bool(_KNOWN_FORMAT_PATTERN.fullmatch(candidate)) or all(
        _KNOWN_FORMAT_PATTERN.fullmatch(segment)
        or all(map(_is_name_part, _SEPARATOR_PATTERN.split(segment)))
        for segment in candidate.split("/")
    )


def chars_per_token(candidate: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        candidate[start : start + _ENCODE_CHUNK_SIZE]
        for start in range(0, len(candidate), _ENCODE_CHUNK_SIZE)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def load_encoding(rank_data: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_TOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _is_name_part(part: str) -> bool:
    may_be_key = _LONG_RUN_PATTERN.search(part) and len(set(part)) >= _MIN_KEY_LETTERS
    return bool(_NAME_PART_PATTERN.fullmatch(part)) and not may_be_key
