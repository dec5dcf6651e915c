"""Tests for secret scanning. All credentials and hosts in this module are fake."""

import hashlib
import random
import re
from itertools import combinations

from daybreak.llm import jobs
from daybreak.llm.credentials import RULES, SECRET, scan_secrets
from tests.llm.corpora import (
    collect_by_id,
    write_data_dir,
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)

ACCESS_ID = "AKIA" + "EXAMPLE2" * 2
FAKE_SECRET = "madeUp7Xq2Lw9Zr4Tn8Bv3Kc6Hy1Js5F"


def detect_secret_kinds(spark, texts: list[str], **options) -> list[list[str]]:
    rows = scan_secrets(make_documents_df(spark, enumerate(texts)), **options).collect()
    return [[finding.kind for finding in row.secrets] for row in rows]


def test_weak_matches_are_reported_only_with_complementary_match(spark):
    expected = {
        FAKE_SECRET: [],
        "user=alice host=db.example.com": [],
        f"pwd=abcd {FAKE_SECRET}": [],
        f"see https://example.com/{FAKE_SECRET} or https://example.org": [],
        f"{ACCESS_ID} {FAKE_SECRET}": ["access", "opaque"],
        "DB_HOST=db.example.com\nDB_USER=alice\nDB_PASS=ab!c": [
            "host",
            "login",
            "passphrase",
        ],
        "https://example.com password=madeup": ["url", "assign"],
        "postgres://alice:madeup@db.example.com": ["url_login"],
    }
    assert detect_secret_kinds(spark, list(expected)) == list(expected.values())


def test_links_matches_only_within_scope_and_max_gap(spark):
    gaps = [" " * 20, " " * 21, "\n", "\n \n", "\r\n\r\n", "\n[other]\n"]
    linked = [
        len(kinds) == 2
        for kinds in detect_secret_kinds(
            spark, [ACCESS_ID + gap + FAKE_SECRET for gap in gaps], reach=20
        )
    ]
    assert linked == [True, False, True, False, False, False]


def test_handles_edge_case_texts(spark):
    rows = [
        (0, None),
        (1, ""),
        (None, f"🙂é {ACCESS_ID} {FAKE_SECRET}"),
        (3, f"{ACCESS_ID} {FAKE_SECRET}\n" * 20_000),
    ]
    results = scan_secrets(
        with_clashing_columns(make_documents_df(spark, rows + rows[2:3]), "secrets")
    ).collect()
    assert results[0].secrets == results[1].secrets == []
    assert [finding[3:] for finding in results[2].secrets] == [
        (3, 23, [24]),
        (24, 56, [3]),
    ]
    assert len(results[3].secrets) == 40_000
    assert results[4] == results[2]
    assert preserves_clashing_columns(results)


def test_base_spans_match_reference_regex_search(spark, tmp_path):
    def find_base_spans(text: str) -> list[str]:
        assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [
            ("assign", match)
            for match in re.finditer(assign_pattern, text)
            if len(match[2]) >= 6
        ]
        spans += [
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ]
        spans += [
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ]
        spans.sort(key=lambda span: span[1].start())
        return [f"{kind}:{match.start()}:{match.end()}" for kind, match in spans]

    rng = random.Random(0)
    fragments = [
        "ToKen",
        "ſecret",
        "api_key",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "AKIA",
        "12345678",
        "abcdef012345",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    report = collect_by_id(
        jobs.secret_report(
            spark,
            write_data_dir(
                tmp_path, documents=make_documents_df(spark, enumerate(texts))
            ),
        )
    )
    for doc_id, spans in enumerate(map(find_base_spans, texts)):
        row = report[doc_id]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def brute_force_linked_matches(text: str, max_gap: int) -> list[tuple]:
    matches = [
        (match, rule)
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]
    matches = sorted(
        ((*match.span(), rule) for match, rule in matches if rule.accepts(match)),
        key=lambda span: span[0],
    )
    links_by_match = {
        (start, end, rule): []
        for i, (start, end, rule) in enumerate(matches)
        if rule.strong
        or rule.role != SECRET
        or all(end > earlier_end for _, earlier_end, _ in matches[:i])
    }
    for first, second in combinations(links_by_match, 2):
        lines_between = text[first[0] : second[0]].split("\n")[1:-1]
        same_scope = not any(
            line.strip() in ("", "[section]") for line in lines_between
        )
        if (
            same_scope
            and 0 <= second[0] - first[1] <= max_gap
            and [first[2].role, second[2].role].count(SECRET) == 1
        ):
            links_by_match[first].append(second[0])
            links_by_match[second].append(first[0])
    return [
        (rule.kind, start, end, links)
        for (start, end, rule), links in links_by_match.items()
        if rule.strong or links
    ]


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        ACCESS_ID,
        FAKE_SECRET,
        "user=alice",
        "host=db.example",
        "pwd=abcd",
        "token=madeup",
        "https://example.com/",
    ]
    gaps = [" ", " ", ", ", "\n", "\n \n", "\n[section]\n", " 🙂 some words between "]
    texts = [
        "".join(rng.choices(fragments + gaps * 2, k=rng.randint(0, 30)))
        for _ in range(1500)
    ]
    rows = scan_secrets(make_documents_df(spark, enumerate(texts)), reach=25).collect()
    actual = [[(finding.kind, *finding[3:]) for finding in row.secrets] for row in rows]
    assert actual == [brute_force_linked_matches(text, 25) for text in texts]
    assert sum(not finding.strong for row in rows for finding in row.secrets) > 500
