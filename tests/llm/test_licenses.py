import random
import re
from importlib.resources import files

import pytest

from daybreak.llm import jobs
from daybreak.llm.licenses import LicenseTemplate, scan_licenses, split_words
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)

# The copyright holder is fictional.
ISC_HEADER = """/* Copyright (c) 2020 Example Widgets Ltd
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS LTD DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
 * INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
 * SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
 * OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
 * CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE. */"""


def test_automaton_matches_equivalent_regex():
    markup = (
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";match=".{1,2}">> '
        '<<var;name="y";match="b b|c|">> d'
    )
    template = LicenseTemplate("label", "name", markup)
    pattern = re.compile("a(bc?)?.{1,2}(bb|c|)d")
    rng = random.Random(0)
    for _ in range(3000):
        letters = "".join(rng.choices("abcd", k=rng.randint(0, 10)))
        spans, first_match = template.places(
            split_words(" ".join(letters))
        ), pattern.search(letters)
        assert min(spans, default=None) == (first_match and first_match.start())
        assert all(
            pattern.fullmatch(letters[start:end]) for start, end in spans.items()
        )


@pytest.mark.parametrize(
    "markup", ["", "a <<beginOptional>> b", "a <<endOptional>>", 'a <<var;match=".+">>']
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        LicenseTemplate("label", "name", markup)


def test_replaceable_text_may_vary_but_required_text_must_match(spark):
    texts = [
        ISC_HEADER,
        ISC_HEADER.replace("and distribute", "and/or distribute").replace(
            "THE AUTHOR", "ANY OF US"
        ),
        ISC_HEADER.replace("with or without fee", "without fee"),
        ISC_HEADER.replace("any purpose", "any peaceful purpose"),
        "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
    ]
    rows = scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    assert [[match.label for match in row.licenses] for row in rows] == [
        ["isc"],
        ["isc"],
        [],
        [],
        ["gpl-3", "all-rights-reserved"],
    ]
    assert rows[0].licenses[0][:2] == (0, rows[0].n_words)
    assert 1 > rows[0].score > rows[4].score > rows[2].score == 0


def test_report_counts_base_phrase_matches_in_edge_case_texts(spark, tmp_path):
    rows = [
        (0, None),
        (1, "écc by nc, under the MIT licensed"),
        (2, "CC-BY-NC cc_by_nc\nApache License, Version 2.0"),
        (3, "word " * 300_000 + "Released under the MIT License."),
        (None, ""),
        (None, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "base", "score")
    assert preserves_clashing_columns(scan_licenses(docs_df).collect())
    report = (
        jobs.license_report(spark, write_data_dir(tmp_path, documents=docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:7] for row in report] == [
        (None, 0, 0, None, None, "", ""),
        (None, 0, 0, None, None, "", ""),
        (0, 0, 0, None, None, "", ""),
        (1, 7, 0, None, None, "", ""),
        (2, 11, 3, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        (3, 300_005, 1, 300_001, 300_001, "mit", "mit"),
    ]


def spaced(text: str) -> str:
    """Normalize text to ASCII-lowercased words, each followed by a single space."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    return "".join(f"{word} " for word in words)


def build_pattern_and_example(markup: str, rng: random.Random) -> tuple[str, str]:
    """Return the template's equivalent regex over :func:`spaced` text and an example that matches the template."""
    segments = []
    for segment in re.split("(?s)(<<.*?>>)", markup):
        if wildcard_match := re.search(r'match="\.\{(\d+),(\d+)\}"', segment):
            min_words, max_words = map(int, wildcard_match.groups())
            segments.append(
                (
                    f"([^ ]+ ){{{min_words},{max_words}}}",
                    " any " * rng.randint(min_words, max_words),
                )
            )
        elif alternation_match := re.search('(?s)match="(.*)"', segment):
            alternatives = list(map(spaced, alternation_match[1].split("|")))
            segments.append(
                (f"({'|'.join(alternatives)})", f" {rng.choice(alternatives)}")
            )
        elif segment.endswith("Optional>>"):
            segments.append(("(" if "begin" in segment else ")?", " "))
        else:
            segments.append((spaced(segment), segment))
    return tuple(map("".join, zip(*segments)))


def test_report_matches_reference_regex_search_on_random_texts(spark, tmp_path):
    rng = random.Random(0)
    patterns = []
    examples = [*jobs.BASE_PHRASES.values(), "CC-BY", "é", "\n"] * 3
    for path in sorted(files("daybreak.llm").joinpath("license_templates").iterdir()):
        pattern, example = build_pattern_and_example(path.read_text(), rng)
        patterns.append((path.name.partition(".")[0], pattern))
        examples.append(example)

    def maybe_corrupt(text: str) -> str:
        words = text.split(" ")
        words[rng.randrange(len(words))] *= rng.choice([0, 1, 1, 2])
        return " ".join(words)

    texts = [
        ". ".join(map(maybe_corrupt, rng.choices(examples, k=rng.randint(0, 4))))
        for _ in range(600)
    ]
    report_df = jobs.license_report(
        spark,
        write_data_dir(tmp_path, documents=make_documents_df(spark, enumerate(texts))),
    )
    for row, normalized in zip(
        sorted(report_df.collect()), map(spaced, texts), strict=True
    ):
        base_matches = {
            normalized.count(" ", 0, match.start()): label
            for label, phrase in jobs.BASE_PHRASES.items()
            for match in re.finditer(f"(?<![^ ]){phrase} ", normalized)
        }
        labels = {
            *base_matches.values(),
            *(
                label
                for label, pattern in patterns
                if re.search(f"(?<![^ ]){pattern}", normalized)
            ),
        }
        assert row[1:5] == (
            normalized.count(" "),
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        )
        assert row[5:7] == (
            ",".join(sorted(set(base_matches.values()))),
            ",".join(sorted(labels)),
        )
