"""License detection by template matching.

A template is a license text with markup in the style of the SPDX license list:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region and can be nested;
- ``<<var;name="work";match="software|work">>`` matches one of the listed alternatives;
- ``<<var;name="holder";match=".{1,12}">>`` matches any 1 to 12 words.

Each template is compiled into a word-level automaton. A text matches only if it contains all the mandatory
text verbatim. Punctuation, line breaks, comment markers and ASCII case are ignored.
"""

import re
from collections.abc import Iterable, Sequence
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybreak.llm.columns import text_or_empty
from daybreak.llm.tasks import with_computed_columns

# The number of mandatory words at which a match scores 0.5.
HALF_SCORE_WORDS = 3

# Words consist of digits, letters and non-ASCII bytes; all other bytes become spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WILDCARD = b"*"
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(
    r'var;.*match="(?:\.\{(?P<least>\d+),(?P<most>\d+)\}|(?P<wordings>[\w\s|-]*))"',
    re.DOTALL,
)


def split_words(text: str) -> list[bytes]:
    """Split ``text`` into the normalised words used for template matching."""
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


class LicenseTemplate:
    """An automaton that matches the variant ``name`` of the license ``label``."""

    def __init__(self, label: str, name: str, markup: str):
        self.label, self.name = label, name
        self._arcs: list[dict[bytes, list[int]]] = [{}]
        mandatory, states, optional_stack = [], {0}, []
        for i, part in enumerate(_TAG_PATTERN.split(markup)):
            if i % 2 == 0:
                states = self._extend(states, split_words(part))
                mandatory += [] if optional_stack else split_words(part)
            elif part == "beginOptional":
                optional_stack.append(states)
            elif part == "endOptional" and optional_stack:
                states = states | optional_stack.pop()
            elif variable := _VARIABLE_PATTERN.fullmatch(part):
                states = self._extend_by_variable(states, variable)
            else:
                raise ValueError(f"template {label}.{name}: unexpected <<{part}>>")
        if optional_stack or not mandatory:
            raise ValueError(
                f"template {label}.{name} needs mandatory words and closed optional regions"
            )
        self._accepting = states
        self.mandatory_words = len(mandatory)
        self.vocabulary = frozenset(mandatory)

    def places(self, words: Sequence[bytes]) -> dict[int, int]:
        """Map each match's start offset to its furthest end offset (exclusive) in one pass over ``words``."""
        matches, starts = {}, {}
        initial_arcs = self._arcs[0]
        for position, word in enumerate(words):
            if (
                not starts
                and word not in initial_arcs
                and _WILDCARD not in initial_arcs
            ):
                continue
            # States are visited in start offset order, so each keeps its earliest start.
            prev_starts, starts = {**starts, 0: position}, {}
            for state, start in prev_starts.items():
                for target in (
                    *self._arcs[state].get(word, ()),
                    *self._arcs[state].get(_WILDCARD, ()),
                ):
                    starts.setdefault(target, start)
            for state in self._accepting.intersection(starts):
                matches[starts[state]] = position + 1
        return matches

    def _extend(self, states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            target = len(self._arcs)
            self._arcs.append({})
            for state in states:
                self._arcs[state].setdefault(word, []).append(target)
            states = {target}
        return states

    def _extend_by_variable(self, states: set[int], variable: re.Match) -> set[int]:
        if variable["wordings"] is not None:
            return set().union(
                *(
                    self._extend(states, split_words(text))
                    for text in variable["wordings"].split("|")
                )
            )
        min_words = int(variable["least"])
        max_words = int(variable["most"])
        end_states = states = self._extend(states, [_WILDCARD] * min_words)
        for _ in range(max_words - min_words):
            states = self._extend(states, [_WILDCARD])
            end_states = end_states | states
        return end_states


def load_standard_templates() -> list[LicenseTemplate]:
    """Load the full texts and notices of common licenses from ``license_templates/LABEL.NAME.txt``."""
    paths = sorted(
        files(__package__).joinpath("license_templates").iterdir(),
        key=lambda path: path.name,
    )
    return [
        LicenseTemplate(*path.name.split(".")[:2], path.read_text(encoding="utf-8"))
        for path in paths
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text against ``templates``, which default to the standard templates.

    Adds ``n_words``, ``licenses`` and ``score``. ``licenses`` lists the matches in text order, each with
    ``first_word`` (zero-based), ``end_word`` (exclusive), ``label``, ``template`` and ``mandatory_words``.
    ``score`` is 0 without a match and approaches 1 as the largest ``mandatory_words`` increases.

    Rows are scanned independently and results depend only on the text, so duplicate rows get identical results.
    Null or empty texts have no words or matches. Empty input returns an empty result. Existing columns with
    these three names are overwritten, so rename another operator's ``score`` first to preserve it.
    """
    templates = load_standard_templates() if templates is None else list(templates)
    vocabulary = frozenset().union(*(template.vocabulary for template in templates))

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = split_words(text)
        matched_vocabulary = vocabulary.intersection(words)
        return len(words), sorted(
            (start, end, template.label, template.name, template.mandatory_words)
            for template in templates
            if template.vocabulary <= matched_vocabulary
            for start, end in template.places(words).items()
        )

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(scan_text, texts.to_pylist())))

    match_schema = "struct<first_word: long, end_word: long, label: string, template: string, mandatory_words: int>"
    max_words_expr = "coalesce(array_max(licenses.mandatory_words), 0)"
    scanned_df = with_computed_columns(
        docs,
        text_or_empty(text_column),
        scan_batch,
        f"n_words long, licenses array<{match_schema}>",
    )
    return scanned_df.withColumn(
        "score", expr(f"{max_words_expr} / ({max_words_expr} + {HALF_SCORE_WORDS})")
    )
