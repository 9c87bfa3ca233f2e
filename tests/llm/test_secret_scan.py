"""Test the secret scanner against a full-text regex scan. All credentials here are fake."""

import base64
import random
import re
import string
import zlib
from collections import Counter

from hirelake.llm.secret_scan import (
    DETECTORS,
    has_bech32_checksum,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, to_row_counts, documents
from tests.support import rows


def make_checksummed_token(prefix, body="MadeUpForTheTestOnly0123456789"):
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(digits[crc // 62**exponent % 62] for exponent in range(5, -1, -1))
    )


def make_jwt(header):
    return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'madeup' * 4}"


HEX = "0123456789abcdef" * 2
SECRET_CASES = {
    make_checksummed_token("ghp_"): ["github"],
    make_checksummed_token("ghp_").replace("Made", "Maid"): [],
    make_checksummed_token("npm_"): ["npm"],
    make_jwt(b'{"alg":"HS256"}'): ["jwt"],
    make_jwt(b'{"other":1}'): [],
    "-----BEGIN {0}-----\nmade-up\n-----END {0}-----".format("EC PRIVATE KEY"): [
        "private_key"
    ],
    f'🚀 "API_Key" = "{HEX}"': ["assign", "hex"],
    "-".join(["xoxb", "1" * 10, "madeup" * 3]): ["slack"],
    "_".join(["sk", "live", "madeup" * 4]): ["stripe"],
    "AIza" + "madeup_" * 5: ["google"],
    "AGE-SECRET-KEY-1" + "Q" * 58: [],
    "AKIA" + "MADEUP00" * 2: ["access"],
    f"AKIA{'X' * 15} password: 12345 {HEX[:23]} the secret is out": [],
}


def find_expected_secrets(text):
    findings = []
    for index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text or "", re.ASCII):
            if detector.accepts(match.groupdict().get("value", match[0])):
                findings.append((match.start(), index, detector.kind, match.end()))
    return tuple((kind, start, end) for start, _, kind, end in sorted(findings))


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(8)
    fragments = [
        *SECRET_CASES,
        *"ToKen passwd apikey ſecret = : ' \" AKIA A f é - x12".split(),
    ]
    fragments += [" ", HEX.upper()]
    random_docs = [(n, "".join(rng.choices(fragments, k=12))) for n in range(2000)]
    records = [*EDGE_CASE_DOCS, *random_docs, (1, f"{LONG_TEXT} token={HEX}")]
    records += [(2, "a" * 200_000), (3, "eyJ" * 50_000)]
    actual = rows(scan_secrets(documents(spark, records)))
    spans = (
        (doc_id, tuple((f["kind"], f["start"], f["end"]) for f in findings))
        for doc_id, findings in actual
    )
    assert Counter(spans) == Counter(
        (doc_id, find_expected_secrets(text)) for doc_id, text in records
    )


def test_detects_only_tokens_with_valid_length_and_checksum(spark):
    scanned_df = scan_secrets(documents(spark, enumerate(SECRET_CASES)))
    actual = sorted(rows(scanned_df, "doc_id", "findings.kind"))
    assert [kinds for _, kinds in actual] == list(SECRET_CASES.values())


def test_bech32_checksum_accepts_spec_test_vectors():
    assert has_bech32_checksum("A12UEL5L")
    assert has_bech32_checksum("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not has_bech32_checksum("A12UEL5Q")


def test_redaction_masks_each_secret_once_and_preserves_other_content(spark):
    doc_with_secrets = (1, f"é token = '{HEX}', then {make_checksummed_token('npm_')}.")
    docs_df = documents(spark, [*EDGE_CASE_DOCS, doc_with_secrets])
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_DOCS, (1, "é token = '[REDACTED]', then [REDACTED].")]
    assert to_row_counts(redacted_df, "doc_id", "text") == Counter(expected)
    assert scan_secrets(redacted_df).filter("size(findings) > 0").isEmpty()
    assert rows(scan_secrets(documents(spark, []))) == []
