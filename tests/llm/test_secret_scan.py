"""Test the secret scanner against plain regex matching and brute-force pairing. All credentials are fake."""

import random
import re

from hirestream.llm.secret_scan import DETECTORS, find_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents,
    sort_rows,
    with_conflicting_columns,
)

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0+" * 5
HEX = "0123456789abcdef" * 2


def find_pairs_brute_force(text, max_distance):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    matches = sorted(
        (
            match.start(),
            rank,
            match.end(),
            sum(offset < match.start() for offset in paragraph_breaks),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.check, match[0], re.ASCII)
    )
    findings = []
    for start, rank, end, paragraph in matches:
        rule = DETECTORS[rank]
        nearby_roles = {
            DETECTORS[r].role
            for s, r, e, p in matches
            if p == paragraph and max(s - end, start - e) <= max_distance
        }
        if rule.strong or (len(nearby_roles) > 1 and "secret" in nearby_roles):
            findings.append(
                (
                    start,
                    end,
                    rule.kind,
                    rule.role,
                    rule.strong,
                    sorted(nearby_roles - {rule.role}),
                )
            )
    return findings


def test_weak_matches_require_nearby_complementary_match(spark):
    url = "https://db.example/x"
    expected = {
        f"😀 Token = '{HEX}'": [("assign", f"Token = '{HEX}"), ("hex", HEX)],
        f"{ACCESS_KEY_ID[:-1]} {HEX[:23]} secret: token: abcdefgh": [],
        f"{RANDOM_KEY} pwd=abc": [],
        f"{ACCESS_KEY_ID} {RANDOM_KEY}": [
            ("access", ACCESS_KEY_ID),
            ("random_key", RANDOM_KEY),
        ],
        f"{ACCESS_KEY_ID}\n \n{RANDOM_KEY}": [("access", ACCESS_KEY_ID)],
        "host=db.example:5432\nuser=ada\npasswd=abc": [
            ("host", "host=db.example:5432"),
            ("account", "user=ada"),
            ("short_password", "passwd=abc"),
        ],
        "Write to ada@mail.example.": [],
        f"Write to ada@mail.example or visit {url}": [],
        "host=db.example user=ada": [],
        "ada@mail.example pwd:abc": [
            ("email", "ada@mail.example"),
            ("short_password", "pwd:abc"),
        ],
        f"{url}{' ' * 200}pwd=abc": [("url", url), ("short_password", "pwd=abc")],
        f"{url}{' ' * 201}pwd=abc": [],
    }
    texts = list(expected)
    findings_df = find_secrets(make_documents(spark, enumerate(texts)))
    assert {
        texts[i]: [(span.kind, texts[i][span.start : span.end]) for span in spans]
        for i, spans in findings_df.collect()
    } == expected
    assert_no_python_udfs(findings_df)


def test_findings_match_brute_force_on_edge_case_and_dense_texts(shuffling):
    rng = random.Random(0)
    fragments = [
        ACCESS_KEY_ID,
        RANDOM_KEY,
        HEX,
        "API_KEY:",
        "token=abcde",
        "login=ada",
        "s3://b/k",
        "server=db1",
        "é😀",
    ]
    fragments += ["\n\n", " ", " ", " ", " " * 7, " " * 19]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices(fragments, k=3_000)),
        "plain text " * 50_000 + ACCESS_KEY_ID,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
    ]
    actual = find_secrets(
        with_conflicting_columns(make_documents(shuffling, rows)), reach=20
    ).collect()
    expected = [
        (doc_id, find_pairs_brute_force(text or "", 20)) for doc_id, text in rows
    ]
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows(expected)


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []
