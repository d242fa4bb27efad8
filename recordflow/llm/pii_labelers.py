"""PII candidate extraction, and the weak labeling functions that vote on each candidate."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from recordflow.llm.pii_patterns import PII_KINDS, PiiKind

FOR, ABSTAIN, AGAINST = 1, 0, -1

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3
_WORD_PATTERN = re.compile(r"[^\W\d][\w-]*")
# Context words suggesting that the following number or name is a non-personal identifier.
_NEGATIVE_CUES = frozenset(
    "build checksum commit invoice isbn md5 model order part release revision section serial sha sha1 sha256 sku"
    " tracking version".split()
)


class Candidate(NamedTuple):
    """A candidate span's code point offsets, text and surrounding context. A `certain` candidate needs no votes."""

    kind: PiiKind
    start: int
    end: int
    certain: bool
    span: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        return _WORD_PATTERN.findall(self.before.lower())[-_CONTEXT_WORDS:]

    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS.values()]

    def features(self) -> list[str]:
        """Return the classifier's features: the votes, plus shape, length and context features the labelers lack."""
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", self.span[:40]))
        *_, second_prev_word, prev_word = "", "", *self.words_before()
        next_word, *_ = *_WORD_PATTERN.findall(self.after.lower()), ""
        values = [
            "",
            *self.votes(),
            shape,
            len(self.span).bit_length(),
            second_prev_word,
            prev_word,
            next_word,
        ]
        return [
            f"{self.kind.name} {index} {value}" for index, value in enumerate(values)
        ]


def find_candidates(text: str) -> list[Candidate]:
    """Return all spans that match a PII pattern, ordered by kind and then by position."""
    candidates = []
    matches_prefilter = cache(lambda pattern: re.search(pattern, text))
    for kind in (kind for kind in PII_KINDS if matches_prefilter(kind.clue)):
        certain_by_span = dict.fromkeys(kind.loose(text), False)
        certain_by_span |= {
            (start, end): kind.is_valid(text[start:end])
            for start, end in kind.strict(text)
        }
        for start, end in sorted(certain_by_span):
            before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
            after = text[end : end + _CONTEXT_CHARACTERS]
            candidates.append(
                Candidate(
                    kind,
                    start,
                    end,
                    certain_by_span[start, end],
                    text[start:end],
                    before,
                    after,
                )
            )
    return candidates


def _passes_check(candidate: Candidate) -> int:
    return FOR if candidate.kind.is_valid(candidate.span) else AGAINST


def _has_usual_layout(candidate: Candidate) -> int:
    return FOR if re.fullmatch(candidate.kind.layout, candidate.span) else ABSTAIN


def _is_part_of_longer_token(candidate: Candidate) -> int:
    is_embedded = re.search(r"(?:\w|\d[.-])\Z", candidate.before) or re.match(
        r"\w|[.-]\d", candidate.after
    )
    return AGAINST if is_embedded else ABSTAIN


def _has_known_part(candidate: Candidate) -> int:
    return FOR if re.search(candidate.kind.known, candidate.span) else ABSTAIN


def _is_placeholder(candidate: Candidate) -> int:
    return AGAINST if re.search(candidate.kind.placeholder, candidate.span) else ABSTAIN


def _follows_cue(candidate: Candidate) -> int:
    return (
        ABSTAIN
        if set(candidate.kind.cues.split()).isdisjoint(candidate.words_before())
        else FOR
    )


def _follows_negative_cue(candidate: Candidate) -> int:
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(candidate.words_before()) else AGAINST


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex: passes its check": _passes_check,
    "regex: usual layout": _has_usual_layout,
    "regex: part of a longer token": _is_part_of_longer_token,
    "gazetteer: known part": _has_known_part,
    "gazetteer: placeholder": _is_placeholder,
    "context: cue": _follows_cue,
    "context: counter-cue": _follows_negative_cue,
}
