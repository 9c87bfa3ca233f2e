"""Detect and redact credentials in three stages, each far more selective than the last.

A single Aho-Corasick pass finds the keywords of all detectors. A detector's regex runs only at
offsets where one of its keywords starts. If the token format embeds a checksum, it is then
validated. The scan needs no shuffle and runs in time linear in the text length.
"""

import base64
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hirelake.llm.batches import releasing_memory
from hirelake.llm.corpus import select_texts

REDACTION_MASK = "[REDACTED]"

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Bech32 alphabet and checksum generator, as defined in BIP 173.
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Detector(NamedTuple):
    """Detection rule for one kind of secret. Every `pattern` match must start with a keyword.

    `keywords` are case-insensitive, and a hex digit in a keyword matches any hex digit. The secret
    is the pattern's `value` group if it has one, otherwise the whole match. It is reported only if
    it passes the `accepts` validator.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[str], bool] = bool


def has_crc32(token: str) -> bool:
    """Check that the last six characters are the base62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    expected_crc = sum(
        _BASE62.index(digit) * 62**i for i, digit in enumerate(body[:-7:-1])
    )
    return expected_crc == zlib.crc32(body[:-6].encode())


def has_bech32_checksum(key: str) -> bool:
    """Check that a Bech32-encoded key has a valid checksum."""
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in [
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(_BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signing_header(token: str) -> bool:
    """Check that the first segment of a JWT decodes to a header with an `alg` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    Detector("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 20),
    Detector("hex", ("0" * 24,), r"[0-9a-f]+", lambda value: len(value) >= 24),
)

# The base detectors plus the token formats published by these services and standards.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        has_crc32,
    ),
    Detector("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])", has_crc32),
    Detector(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        has_bech32_checksum,
    ),
    Detector(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        has_signing_header,
    ),
    Detector("slack", ("xox",), r"\bxox[abprs]-\d{8,}-[A-Za-z0-9-]{10,}"),
    Detector("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    Detector("google", ("AIza",), r"\bAIza[\w-]{35}(?![\w-])"),
    Detector(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("value", pa.int64()),
        ]
    )
)

# Lowercase ASCII and map every hex digit to 0, so hex strings can be matched as keywords too.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


def _normalize_text(text: str) -> str:
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


class _SecretScanner:
    def __init__(self, detectors: Sequence[Detector]):
        self.detectors = detectors
        self.patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        detectors_by_keyword = defaultdict(set)
        for idx, detector in enumerate(detectors):
            for keyword in detector.keywords:
                detectors_by_keyword[_normalize_text(keyword)].add(idx)
        self.automaton = ahocorasick.Automaton()
        for keyword, detector_indices in detectors_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), detector_indices))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        findings = []
        resume_offsets = [0] * len(self.detectors)
        for last_pos, (keyword_len, detector_indices) in self.automaton.iter(
            _normalize_text(text)
        ):
            start = last_pos - keyword_len + 1
            for idx in detector_indices:
                if start >= resume_offsets[idx] and (
                    match := self.patterns[idx].match(text, start)
                ):
                    resume_offsets[idx] = match.end()
                    value_group = match.re.groupindex.get("value", 0)
                    if self.detectors[idx].accepts(match[value_group]):
                        findings.append(
                            (start, idx, match.end(), match.start(value_group))
                        )
        return [
            (self.detectors[i].kind, start, end, value_start)
            for start, i, end, value_start in sorted(findings)
        ]

    def redact(self, text: str, mask: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start in self.find(text)
        ):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_secrets(
    text: Column | str, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return an array of findings sorted by `start`, then detector order. Empty for null text.

    `start` and `end` (exclusive) delimit the match, and `value` is where the secret itself starts.
    All offsets are in code points. Matches of the same `kind` are leftmost and never overlap, even
    with a match that failed validation. Matches of different kinds may overlap.
    """

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint, value: bigint>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(detectors)
        for batch in batches:
            yield pa.array(
                [scanner.find(text.as_py() or "") for text in batch], _FINDINGS_TYPE
            )

    return find(text)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and `findings` (see `find_secrets`) for every row, including duplicates.

    Null and empty texts have no findings, and long texts are never truncated. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    return select_texts(docs).select(
        "doc_id", find_secrets("text", detectors).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = REDACTION_MASK,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `text` with a single `mask`.

    All rows and columns are preserved. Key names such as `password =` are left unchanged, as are
    null and empty texts.
    """

    @arrow_udf("string")
    @releasing_memory
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(detectors)
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                (text and scanner.redact(text, mask) for text in texts), pa.string()
            )

    return docs.withColumn("text", redact("text"))
