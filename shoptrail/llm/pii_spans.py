"""Extract strict PII matches, candidate spans and candidate features from a single text.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

CONTEXT_CHARS = 48


class Span(NamedTuple):
    """A PII kind and its code point offsets in the text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    weighted = (
        int(digit) << (index % 2)
        for index, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    normalized = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def _regex_matcher(pattern: str) -> Callable[[str], object]:
    return re.compile(pattern).fullmatch


# Strict formats that are detected without the model, and the validators their matches must pass.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_PATTERN)
_EMAIL_LATER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_STRICT_NUMBER_RULES = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 14 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that emits group 1 of each ``pattern`` match, in texts that match ``trigger``.

    ``check`` validates the value's format, and ``cues`` lists keywords that typically precede it.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], object]
    cues: str


_DIGIT_PATTERN = "[0-9]"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"@|[\[(]at|dot",
        rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}})",
        _regex_matcher(r".*\W(?:com|org|net|edu|gov|info|example|[a-z]{2})"),
        "email mail e-mail contact write correo courriel",
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        _is_ipv6,
        "ip ipv6 address host client",
    ),
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        r"(?a)(?<!\d)(?=(\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d))",
        _passes_luhn,
        "card visa mastercard amex credit kreditkarte carte tarjeta",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?a)(?<![\d(+])(?=((?:\+?\d{1,3}[ .-]?)?\(\d{2,5}\) ?\d{2,4}[ .-]?\d{3,5}"
        r"|\+?\d{1,5}(?:[ ./-]\d{2,8}){1,4}|\+?\d{7,13})(?!\d))",
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
        "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    ),
    CandidateGenerator(
        "ssn",
        _DIGIT_PATTERN,
        r"(?a)(?<!\d)(\d{3}[ -]?\d{2}[ -]?\d{4})(?!\d)",
        _regex_matcher(r"(?!000|666|9)...\D?(?!00)..\D?(?!0000)...."),
        "ssn social security",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT_PATTERN,
        r"(?a)\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{0,2}\d)?)\b",
        _is_iban,
        "iban account bank konto compte cuenta",
    ),
    CandidateGenerator(
        "birthdate",
        _DIGIT_PATTERN,
        r"(?a)(?<!\d)(\d{1,4}[./-]\d{1,2}[./-]\d{1,4})(?!\d)",
        _regex_matcher(
            r"(?:19|20)\d\d\D[01]?\d\D[0-3]?\d|[0-3]?\d\D[0-3]?\d\D(?:19|20)\d\d"
        ),
        "born birth birthday dob geboren né née nacido nacida",
    ),
    CandidateGenerator(
        "address",
        _DIGIT_PATTERN,
        r"(?a)\b(\d{1,5}(?: [A-Z][a-z]{1,20}){1,3}? (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive))\b",
        _regex_matcher(r"[1-9].*"),
        "address lives live ship deliver",
    ),
    CandidateGenerator(
        "name",
        "Mr|Ms|Dr|ame",
        r"(?:\b(?:Mrs?|Ms|Dr)\.?|\b[Nn]ame(?: is|:)) "
        r"([A-Z][^\W\d]{1,20}(?: [A-Z][^\W\d]{1,20})?)\b",
        str.istitle,
        "mr mrs ms dr my his her their full",
    ),
)
PII_KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)

# Context keywords suggesting that the following number or name is not PII.
_NON_PII_CUES = frozenset(
    "batch build code file id invoice isbn item model order page pages part price product "
    "published ref released serial sku ticket timestamp total tracking updated version".split()
)
_SEPARATOR_CHARS = {
    "spaces": " ",
    "dashes": "-",
    "dots": ".",
    "slashes": "/",
    "brackets": "([",
    "pluses": "+",
}

FEATURES = (
    *(f"is_{kind}" for kind in PII_KINDS),
    *_SEPARATOR_CHARS,
    "length",
    "digits",
    "groups",
    "first_group",
    "last_group",
    "leading_zero",
    "well_formed",
    "continues_left",
    "continues_right",
    "cue_nearness",
    "harmless_nearness",
)


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield standard-format emails, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched left to right without overlap. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    if "@" in text:
        end = 0
        while match := _EMAIL_HERE.match(text, end) or _EMAIL_LATER.search(text, end):
            end = match.end()
            yield Span("email", *match.span())
    if re.search(_DIGIT_PATTERN, text):
        for kind, (pattern, is_valid) in _STRICT_NUMBER_RULES.items():
            yield from (
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )


def generate_candidates(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Yield each candidate span with its ``FEATURES`` vector. Spans may overlap."""
    matched_triggers = {
        trigger
        for trigger in {g.trigger for g in CANDIDATE_GENERATORS}
        if re.search(trigger, text)
    }
    for generator in CANDIDATE_GENERATORS:
        if generator.trigger in matched_triggers:
            for match in re.finditer(generator.pattern, text):
                span = Span(generator.kind, *match.span(1))
                yield span, _extract_features(text, span, generator)


def _extract_features(
    text: str, span: Span, generator: CandidateGenerator
) -> list[float]:
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    groups = re.findall(r"[^\W_]+", value) or [""]
    # Ignore cues that are separated from the span by another number.
    reversed_context = re.findall(
        r"[\w-]+", re.split(r"\d\d", left_context)[-1].lower()
    )[::-1]

    def score_proximity(cues) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(reversed_context, 1)
                if word in cues
            ),
            0.0,
        )

    return [
        *(kind == span.kind for kind in PII_KINDS),
        *(sum(map(value.count, chars)) for chars in _SEPARATOR_CHARS.values()),
        len(value),
        len(_extract_digits(value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        groups[0].startswith("0"),
        bool(generator.check(value)),
        bool(re.search(r"(?:\w|\d\)?[ .,/:-]|[A-Z]-)\Z", left_context[-3:])),
        bool(re.match(r"\w|[ .,/:-]\d", text[span.end : span.end + 2])),
        score_proximity(generator.cues.split()),
        score_proximity(_NON_PII_CUES),
    ]
