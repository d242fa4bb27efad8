"""Patterns, validators, gazetteers and context cues for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

Finder = Callable[[str], Iterable[tuple[int, int]]]

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Alice Ana Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth"
    " Emily Emma Francisco Hans Isabel James Javier Jean Jennifer John Jose José Juan Julia Klaus Laura Linda Lucas"
    " Luis Manuel Maria María Marie Mary Michael Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre Richard"
    " Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).replace(" ", "|")
_TITLES = "Dr|Frau|Herr|Madame|Mme|Monsieur|Mr|Mrs|Ms|Sr|Sra"
_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Rd|Road|St|Street|Way"
_CAPITALIZED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _make_regex_finder(*patterns: str) -> Finder:
    """Build a finder that yields the span of each match, or of its capture group if the pattern has one."""
    compiled = [re.compile(pattern) for pattern in patterns]
    return lambda text: (
        match.span(pattern.groups)
        for pattern in compiled
        for match in pattern.finditer(text)
    )


def _make_email_finder(domain_pattern: re.Pattern) -> Finder:
    """Build a finder that matches an email's domain, then scans backwards for the local part.

    A regex that starts with the local part would take quadratic time.
    """

    def find_emails(text: str) -> Iterator[tuple[int, int]]:
        min_start = 0
        for match in domain_pattern.finditer(text):
            start = min_start + len(
                text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
            )
            min_start = match.start()
            if start < match.start():
                min_start = match.end()
                yield start, match.end()

    return find_emails


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_card_number(span: str) -> bool:
    number = _extract_digits(span)
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(number))
    )
    return (
        16 <= len(number) <= 19
        and sum(value // 10 + value for value in luhn_terms) % 10 == 0
    )


def _is_ip_address(span: str) -> bool:
    if ":" not in span:
        return all(
            len(part := octet.lstrip("0")) < 3 or len(part) == 3 and part <= "255"
            for octet in span.split(".")
        )
    try:
        return bool(ipaddress.IPv6Address(span))
    except ValueError:
        return False


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    A `strict` match that passes `is_valid` is always treated as PII. The labelers vote on all other matches.

    `clue` is a prefilter: neither finder runs unless it matches the text. `layout` matches the typical format of a real
    value, `known` and `placeholder` are positive and negative gazetteers, and `cues` are preceding context words.
    """

    name: str
    clue: str
    is_valid: Callable[[str], bool]
    layout: str
    known: str
    placeholder: str
    cues: str
    strict: Finder = _make_regex_finder()
    loose: Finder = _make_regex_finder()


PII_KINDS = (
    PiiKind(
        "email",
        clue=r"[@(\[]",
        strict=_make_email_finder(_DOMAIN_PATTERN),
        loose=_make_email_finder(
            re.compile(
                r" ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+",
                re.I | re.A,
            )
        ),
        is_valid=bool,
        layout=r".{1,250}[A-Za-z]{2}",
        known=r"(?i)gmail|gmx|hotmail|icloud|outlook|proton|yahoo|\b(?:com|de|edu|es|fr|gov|net|org|uk)$",
        placeholder=r"(?i)^(?:no-?reply|someone|user(?:name)?|you(?:rname)?)\b",
        cues="contact correo courriel e-mail email kontakt mail mailto reach write",
    ),
    PiiKind(
        "ip",
        clue="[0-9]",
        strict=_make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        loose=_make_regex_finder(
            r"[23f](?<![\w:].)[0-9a-f]{3}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}"
        ),
        is_valid=_is_ip_address,
        layout=r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}|[0-9a-f:]{8,39}",
        known=r"^(?:2001|2[468ac]0[0-9a-f]):",
        placeholder=r"^(?:0|10|127|192\.168|255)\.|^(?:2001:db8|fe80):",
        cues="address adresse client from host ip login server",
    ),
    PiiKind(
        "card",
        clue="[0-9]",
        strict=_make_regex_finder(r"[0-9](?:[ -]?[0-9]){12,}"),
        loose=_make_regex_finder(r"[0-9](?<!\w.)[0-9]{3}(?:[ .-]?[0-9]{4}){3}\b"),
        is_valid=_is_card_number,
        layout=r"[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        # Issuer prefixes of the major card networks.
        known=r"^(?:2[2-7]|3[457]|4|5[1-5]|6011|62|65)",
        placeholder=r"^(?:0000|1234|4111.?1111|4242.?4242)",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        clue="[0-9]",
        strict=_make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        loose=_make_regex_finder(
            r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
            r"[0-9](?<!\w.)[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}\b",
            r"0(?<!\w.)[1-9](?:(?:[ .][0-9]{2}){4}|[0-9]{1,3}[ /][0-9]{6,8})\b",
        ),
        is_valid=lambda span: 8 <= len(_extract_digits(span)) <= 15,
        layout=r"\+?(?:\(?[0-9]{1,4}\)?[ ./-]){1,5}[0-9]{2,8}",
        # Calling codes of countries in which the corpus languages are spoken.
        known=r"^\+(?:1|3[2-4]|4[1349]|5[247]|61)\b",
        placeholder=r"000.?0000|123.?456.?7890|555.?01[0-9]{2}$",
        cues="call cell fax mobile móvil phone portable tel telefon teléfono téléphone",
    ),
    PiiKind(
        "iban",
        clue="[0-9]",
        loose=_make_regex_finder(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        is_valid=_is_iban,
        layout=r"\w{15,34}|(?:\w{4} )+\w{1,4}",
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)",
        placeholder=r"(?:0000 ?){3}|XXXX",
        cues="account bank compte cuenta iban konto transfer",
    ),
    PiiKind(
        "ssn",
        clue="[0-9]",
        loose=_make_regex_finder(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        is_valid=lambda span: not re.search(r"^(?:000|666|9)|-00-|0000$", span),
        layout=r"[0-8].*",
        known=r"^(?:[0-6]|7[0-7])",
        placeholder=r"111-11-1111|123-45-6789",
        cues="security social ssn taxpayer",
    ),
    PiiKind(
        "secret",
        clue="[0-9]",
        loose=_make_regex_finder(
            r"[=:] ?[\"']?([A-Za-z0-9_+/-]{20,})",
            r"(?:AKIA|gh[pos]_|sk_live_|xox[bp]-)[A-Za-z0-9-]{16,}",
        ),
        is_valid=lambda span: len(set(span)) >= 10
        and 2 <= len(_extract_digits(span)) < len(span),
        layout=r"(?:[a-z]+[_-]){0,2}[A-Za-z0-9+/]{20,200}",
        known=r"^(?:AKIA|gh[pos]_|sk_live_|xox[bp]-)",
        placeholder=r"(?i)changeme|example|xxxx|your",
        cues="api_key apikey auth bearer key passwd password secret token",
    ),
    PiiKind(
        "name",
        clue="[A-Z]",
        loose=_make_regex_finder(
            rf"(?:{_GIVEN_NAMES})(?: [A-Z]\.)? {_CAPITALIZED_WORD_PATTERN}\b",
            rf"(?:{_TITLES})\.? ({_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})?)\b",
        ),
        is_valid=lambda span: len(set(span.split())) == len(span.split()),
        layout=r"\w{3,15}(?: [A-Z]\.)? \w{3,20}",
        known=rf"^(?:{_GIVEN_NAMES}) ",
        placeholder=rf"\b(?:Airport|College|Doe|Inc|Mustermann|University|{_STREET_TYPES})$",
        cues=f"born contact dear name nom nombre patient signed {_TITLES.lower().replace('|', ' ')}",
    ),
    PiiKind(
        "address",
        clue="[0-9]",
        loose=_make_regex_finder(
            rf"[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{1,3}} (?:{_STREET_TYPES})\b"
        ),
        is_valid=lambda span: not span.startswith("0"),
        layout=r"[0-9]{1,4}(?: \w+){2,3}",
        known=r" (?:Avenue|Boulevard|Lane|Road|Street)$",
        placeholder=r"^123 (?:Fake|Main) ",
        cues="address adresse deliver home lives resides ship",
    ),
)
"""Supported PII kinds, in the order their spans are reported."""
