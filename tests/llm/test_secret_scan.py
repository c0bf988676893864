"""Tests for secret scanning. All credentials in this file are fake."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulesift.llm import find_secrets, redact_secrets
from rulesift.llm.secret_scan import BASE_KINDS, scan_text
from tests.llm.samples import make_documents, with_clashing_columns

FRAGMENTS = [
    "Token",
    "to\u212aen",
    "api_key",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "ABCDEFGH",
    "😀",
]
FRAGMENTS += ["0123456789ab", "x", "+", "\n", "${x}", "(", "\\"]


def get_non_base_findings(text):
    return [
        (f.kind, text[f.start : f.end])
        for f in scan_text(text)
        if f.kind not in BASE_KINDS
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_findings_equal_regex_matches_meeting_min_length(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    expected = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        expected += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    actual = [finding[:3] for finding in scan_text(text) if finding.kind in BASE_KINDS]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "text",
    [
        'db_password: str = "h$nt!er 22"',
        "const authToken = `h$nt!er 22`;",
        "$config['client_secret'] => 'h$nt!er 22',",
        '{"user": "ann", "privateKey": "h$nt!er 22"}',
        'pwd := "h$nt!er 22"',
        '#define API_KEY "h$nt!er 22"',
        'define("DB_PASS", "h$nt!er 22");',
        '<add key="SmtpPassword" value="h$nt!er 22"/>',
        'secret = os.getenv("APP", "h$nt!er 22")',
        'passphrase = """h$nt!er 22"""',
    ],
)
def test_detects_literal_assigned_to_sensitive_name(text):
    assert get_non_base_findings(text) == [("literal", "h$nt!er 22")]


@pytest.mark.parametrize(
    "text",
    [
        "<password>h!nter22</password>",
        "run --db-pass=h!nter22 -v",
        'dsn = "a=b;Pwd=h!nter22"',
    ],
)
def test_detects_unquoted_values(text):
    assert get_non_base_findings(text) == [("literal", "h!nter22")]


def test_propagates_constants_through_variables_concatenation_and_templates():
    code = (
        'a = "stale 0ne"\na = "k9!x"\nb = a\nother = "n0t this"\nsecret = b + "Qz7#"\n'
    )
    assert get_non_base_findings(code) == [("propagated", "k9!x"), ("literal", "Qz7#")]
    shell_script = 'PART=w4!ld-c4rd\nexport AUTH_TOKEN="${PART}"\n'
    assert get_non_base_findings(shell_script) == [("propagated", "w4!ld-c4rd")]
    assert get_non_base_findings('pwd = "k9!x"\npwd += "Qz7#"') == [
        ("propagated", "k9!x"),
        ("literal", "Qz7#"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "The secret: nobody knows it.",
        'password = "${FROM_THE_ENVIRONMENT}"',
        'password = "<your password>"',
        "password = read_password(prompt)",
        "token = settings.TOKEN",
        'tokenizer = "word-piece-32"',
        'password_file = "/etc/app/pw1"',
        'if password == "guess 123":',
    ],
)
def test_benign_assignments_produce_no_extra_findings(text):
    assert get_non_base_findings(text) == []


@pytest.mark.parametrize(
    "unit", ["token=", "a = a + a\nsecret = a\n", 'key="', "a", "a.", "pwd+=x1\n"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_scans_and_redacts_edge_case_rows(spark):
    secret_text = f"😀 token={'ab12' * 6} ok"
    long_text = "plain " * 400_000 + secret_text
    rows = [
        (1, None),
        (2, ""),
        (None, secret_text),
        (3, secret_text),
        (3, secret_text),
        (4, long_text),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = [
        [tuple(f)[:3] for f in row.secrets] for row in find_secrets(docs).collect()
    ]
    spans = [("assign", 2, 32), ("hex", 8, 32), ("literal", 8, 32)]
    shifted_spans = [
        (kind, start + 2_400_000, end + 2_400_000) for kind, start, end in spans
    ]
    assert actual == [[], [], spans, spans, spans, shifted_spans]
    redacted = [
        text and text.replace(secret_text, "😀 [SECRET] ok") for _, text in rows
    ]
    assert [row.text for row in redact_secrets(docs).collect()] == redacted


def test_empty_input(spark):
    assert find_secrets(make_documents(spark, [])).isEmpty()
