"""Candidate PII span extraction for a single text, and the labelers that vote on the candidates.

Candidate generation favours recall. A labeler votes 1 for PII, -1 for not PII, or 0 to abstain.
Labelers may be noisy: ``personal_data`` estimates the reliability of each one.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret", "person", "address")

# Strict formats, whose valid matches are always reported. The lookbehinds in the first two patterns only
# skip start positions that cannot match, which keeps the search linear on long runs of letters or digits.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Loose formats as (kind, trigger, pattern). The trigger is a cheap prefilter; the span is capture group 1.
_ASSIGNMENT = r"(?i)(?:pass(?:wor)?d|secret|token|key) ?[:=]"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[op]_|sk[_-]|xox[bp]-)"
LOOSE_PATTERNS = (
    (
        "email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])([\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++)",
    ),
    ("card", r"(\d{4}[ -]?){4}", r"(?<!\d)(\d{4}([ -]?)\d{4}\2\d{4}\2\d{4})(?!\d)"),
    (
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?<![\d+])((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
    ),
    ("national_id", r"\d{3}-\d\d-\d{4}", r"(?<![\d-])(\d{3}-\d\d-\d{4})(?![\d-])"),
    ("secret", _ASSIGNMENT, _ASSIGNMENT + r""" ?["']?([^\s"']{6,})"""),
    ("secret", _KEY_PREFIX, rf"\b({_KEY_PREFIX}[\w-]{{12,}})"),
    ("address", r"\d [A-Z][a-z]+ [A-Z]", r"\b(\d{1,5}(?: [A-Z][a-z]++){2,3})"),
    ("person", r"[A-Z][a-z]+ [A-Z][a-z]", r"\b(?=([A-Z][a-z]++ [A-Z][a-z]++)\b)"),
)
BASE_TRIGGER = r"[0-9@]"

# Keywords in a span's left context: positive cues for each kind, then negative cues shared by all kinds.
_CONTEXT_CUES = {
    "email": r"e-?mail|contact|write|reach",
    "ip": r"ip|address|host|client|login",
    "card": r"card|visa|mastercard|amex|credit|debit|payment",
    "phone": r"phone|tel|telephone|call|mobile|cell|fax",
    "national_id": r"ssn|social security|taxpayer",
    "secret": r"\w*(?:pass(?:wor)?d|secret|token|key)|credentials?",
    "person": r"name is|named|dear|signed|contact|patient|mrs?|ms|dr|prof",
    "address": r"address|lives? at|resides? at|ship to|deliver to",
}
_NEGATIVE_CUES = r"version|release|build|isbn|order|invoice|serial|tracking|sku|part no|section|checksum|commit"
_HONORIFIC_PATTERN = r"\b(?:mrs?|ms|dr|prof)\.? $|\bname is $"
_CONTEXT_CHARACTERS = 24


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase lookup lists of known names and prefixes. The defaults are minimal; extend them for production."""

    given_names: frozenset[str] = frozenset(
        """ahmed alice anna barbara carlos charles daniel david elizabeth emily emma fatima hans james jane jean
        jennifer jessica john jose joseph juan julia karen laura linda maria marie mary michael mohammed olivia
        patricia paul peter pierre priya richard robert sarah sofia susan thomas wei william yuki""".split()
    )
    street_types: frozenset[str] = frozenset(
        "ave avenue boulevard court drive lane place rd road st street way".split()
    )
    mail_domains: frozenset[str] = frozenset(
        "com de edu es fr gov io net org uk".split()
    )
    card_issuers: tuple[str, ...] = (
        "34",
        "35",
        "37",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
        "62",
        "65",
    )
    key_prefixes: tuple[str, ...] = (
        "aiza",
        "akia",
        "asia",
        "gho_",
        "ghp_",
        "sk-",
        "sk_",
        "xoxb-",
        "xoxp-",
    )
    placeholders: tuple[str, ...] = (
        "$",
        "***",
        "<",
        "changeme",
        "example",
        "none",
        "null",
        "xxx",
        "your",
        "{",
    )
    impersonal_ips: tuple[str, ...] = ("0.", "127.", "255.")
    toll_free: tuple[str, ...] = ("800", "833", "844", "855", "866", "877", "888")


@dataclass(frozen=True)
class CandidateSpan:
    """A candidate span with its code point offsets (end exclusive), matched text and lowercased context."""

    kind: str
    start: int
    end: int
    strict: bool
    value: str
    before: str
    after: str

    @property
    def digits(self) -> str:
        return re.sub("[^0-9]", "", self.value)

    @property
    def is_base(self) -> bool:
        return self.strict and _is_valid(self)


def find_candidate_spans(
    text: str, has_base_trigger: bool, has_loose_trigger: list[bool]
) -> Iterator[CandidateSpan]:
    """Yield the leftmost non-overlapping matches of each strict format, valid or not, then the loose matches."""

    def make_candidate(kind: str, start: int, end: int, strict: bool) -> CandidateSpan:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        return CandidateSpan(
            kind, start, end, strict, text[start:end], before.lower(), after.lower()
        )

    for kind, pattern in _BASE_PATTERNS.items():
        if has_base_trigger and (kind != "email" or "@" in text):
            yield from (
                make_candidate(kind, *match.span(), True)
                for match in pattern.finditer(text)
            )
    for (kind, _, pattern), triggered in zip(LOOSE_PATTERNS, has_loose_trigger):
        if triggered:
            yield from (
                make_candidate(kind, *match.span(1), False)
                for match in re.finditer(pattern, text)
            )


def _is_valid(span: CandidateSpan) -> bool:
    digits = span.digits
    match span.kind:
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255
                for octet in span.value.split(".")
            )
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "national_id":
            return not re.match(r"000|666|9|...00|.....0000", digits)
        case "secret":
            return len(set(span.value)) >= 6 and not (
                span.value.isalpha() and span.value[1:].islower()
            )
    return True


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _vote(is_positive: bool) -> int:
    return 1 if is_positive else -1


def _regex_validity(span: CandidateSpan, _: Gazetteer) -> int:
    return 0 if span.kind in ("person", "address") else _vote(_is_valid(span))


def _regex_lookalike(span: CandidateSpan, _: Gazetteer) -> int:
    """Vote against common false positives: short numbers, dates, and a single repeated digit or word."""
    return -bool(
        re.fullmatch(r"\d{1,6}|\d{4}-\d\d-\d\d|(\d)(?:\W*+\1)++|(\w++) \2", span.value)
    )


def _gazetteer_listed(span: CandidateSpan, known: Gazetteer) -> int:
    words = re.findall(r"\w+", span.value.lower())
    match span.kind:
        case "person":
            return _vote(words[0] in known.given_names)
        case "address":
            return _vote(words[-1] in known.street_types)
        case "card":
            return _vote(
                span.digits.startswith(known.card_issuers)
                and len(span.digits) in (15, 16)
            )
        case "email":
            return int(bool(words) and words[-1] in known.mail_domains)
    return int(
        span.kind == "secret" and span.value.lower().startswith(known.key_prefixes)
    )


def _gazetteer_harmless(span: CandidateSpan, known: Gazetteer) -> int:
    if span.kind == "phone":
        return -span.digits[-10:].startswith(known.toll_free)
    return -span.value.lower().startswith(
        known.impersonal_ips if span.kind == "ip" else known.placeholders
    )


def _context_cue(span: CandidateSpan, _: Gazetteer) -> int:
    return bool(re.search(rf"\b(?:{_CONTEXT_CUES[span.kind]})\b", span.before)) - bool(
        re.search(rf"\b(?:{_NEGATIVE_CUES})\b", span.before)
    )


def _context_boundary(span: CandidateSpan, _: Gazetteer) -> int:
    """Vote against a span inside a longer token, and for a name that directly follows an honorific."""
    if span.before[-1:].isalnum() or span.after[:1].isalnum():
        return -1
    return int(
        span.kind == "person" and bool(re.search(_HONORIFIC_PATTERN, span.before))
    )


LABELERS: dict[str, Callable[[CandidateSpan, Gazetteer], int]] = {
    "regex_validity": _regex_validity,
    "regex_lookalike": _regex_lookalike,
    "gazetteer_listed": _gazetteer_listed,
    "gazetteer_harmless": _gazetteer_harmless,
    "context_cue": _context_cue,
    "context_boundary": _context_boundary,
}
