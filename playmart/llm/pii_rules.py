"""PII detection rules: patterns that generate candidate spans and labelers that vote on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

# Gazetteers: common given names and surnames, street types, mail providers, and capitalised words
# that are not part of a person's name.
_GIVEN_NAMES = """
    ahmed alice ana andrea anna antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma fatima francisco hans isabel james jane javier jean jennifer jessica john
    jose josé joseph juan julia karen klaus laura linda lucas luis manuel maria marie maría mary
    michael mohammed nathalie nicolas olga patricia paul peter pierre priya richard robert sabine
    sarah sophie stefan susan thomas ursula wei william wolfgang
"""
_SURNAMES = """
    anderson becker bernard brown chen davis doe dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález hernandez ivanov jackson johnson jones khan kim kumar lee leroy
    lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel perez petit
    pérez rodriguez rodríguez rossi sanchez schmidt schneider silva singh smith sánchez taylor
    wagner wang weber williams wilson zhang
"""
_STREET_TYPES = (
    "ave avenue blvd boulevard calle court drive lane place rd road rue st street way"
)
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
_NAME_STOPWORDS = """
    a an and city college commons company corporation county foundation general inc institute
    licence license ltd new north of public saint san software south states street the this
    university version
"""
# Context keywords indicating that the number or code after them is not PII.
_NON_PII_KEYWORDS = """
    build checksum commit hash invoice isbn md5 model order part published release released serial
    sha sha1 sha256 sku updated version
"""

_WORD_PATTERN = re.compile(r"[^\W_]+")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@\[(]")
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4


class Span(NamedTuple):
    """A candidate span, with its words and preceding context words in lowercase."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]


class Labeler(NamedTuple):
    """A labeling function that votes (PII if ``personal``, otherwise non-PII) or abstains."""

    name: str
    personal: bool
    votes: Callable[[Span], object]


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Matches that pass ``certain`` need no votes."""

    pattern: re.Pattern | regex.Pattern
    labelers: list[Labeler]
    certain: Callable[[Span], bool] | None = None
    # Whether to scan the full text. Most kinds contain a digit, an at sign or a bracket, so by
    # default only lines with one of those are scanned.
    in_prose: bool = False


def _extract_digits(span: Span) -> str:
    return re.sub("[^0-9]", "", span.text)


def _is_ip(span: Span) -> bool:
    octets = [octet.lstrip("0") for octet in span.text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: Span) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(span: Span) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_iban(span: Span) -> bool:
    compact = span.text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_regex_labeler(name: str, pattern: str, personal: bool = True) -> Labeler:
    compiled = re.compile(pattern)
    return Labeler(f"regex:{name}", personal, lambda span: compiled.search(span.text))


def _make_gazetteer_labeler(
    name: str, words: str, word_slice: slice = slice(None), personal: bool = True
) -> Labeler:
    gazetteer = frozenset(words.split())
    return Labeler(
        f"gazetteer:{name}",
        personal,
        lambda span: gazetteer & set(span.words[word_slice]),
    )


def _make_context_labeler(words: str, personal: bool = True) -> Labeler:
    keywords = frozenset(words.split())
    name = "context:cue" if personal else "context:impersonal"
    return Labeler(name, personal, lambda span: keywords & set(span.before))


_NON_PII_LABELER = _make_context_labeler(_NON_PII_KEYWORDS, personal=False)
_PLACEHOLDER_LABELER = _make_regex_labeler(
    "placeholder", r"^\W*(\w)(?:\W?\1){6,}$|12345678|[xX]{4}", personal=False
)
_EMAIL_LABELERS = [
    _make_gazetteer_labeler("provider", _MAIL_PROVIDERS),
    _make_context_labeler("contact email mail reach write"),
]
_PHONE_LABELERS = [
    _make_context_labeler(
        "call cell fax mobile phone tel telefon telephone teléfono tél"
    ),
    _NON_PII_LABELER,
]
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"

# (*SKIP) keeps matching linear: if no match starts at the beginning of a run, none starts inside it.
PII_KINDS = {
    "email": PiiKind(
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        [_make_regex_labeler("domain", r"\.[A-Za-z]{2,12}$"), *_EMAIL_LABELERS],
        certain=lambda span: True,
    ),
    "ip": PiiKind(
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
        [
            Labeler("regex:range", True, _is_ip),
            _make_context_labeler("address client host ip"),
            _NON_PII_LABELER,
        ],
        certain=_is_ip,
    ),
    "card": PiiKind(
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        [
            Labeler("regex:luhn", True, _is_card),
            _make_context_labeler("amex card mastercard visa"),
            _NON_PII_LABELER,
        ],
        certain=_is_card,
    ),
    "phone": PiiKind(
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        [Labeler("regex:length", True, _is_phone), *_PHONE_LABELERS],
        certain=_is_phone,
    ),
    "spelled_email": PiiKind(
        re.compile(
            r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
        ),
        [
            _make_regex_labeler("domain", r"\W[a-z]{2,4}$"),
            _make_regex_labeler("dot", r"\Wdot\W"),
            *_EMAIL_LABELERS,
        ],
    ),
    "local_phone": PiiKind(
        re.compile(
            r"(?<![\w.-])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,7}){1,4}\b(?<=[0-9 .-]{7})"
        ),
        [
            _make_regex_labeler("groups", r"^(\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}$"),
            _PLACEHOLDER_LABELER,
            *_PHONE_LABELERS,
        ],
    ),
    "id_number": PiiKind(
        re.compile(r"\b(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,19}[A-Z]?)\b"),
        [
            _make_regex_labeler(
                "social_security", r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"
            ),
            _make_context_labeler(
                "account card dni nif passport patient security ssn tax"
            ),
            _PLACEHOLDER_LABELER,
            _NON_PII_LABELER,
        ],
    ),
    "iban": PiiKind(
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        [
            Labeler("regex:checksum", True, _is_iban),
            _make_context_labeler("account bank iban"),
            _NON_PII_LABELER,
        ],
    ),
    "secret": PiiKind(
        re.compile(
            r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[\w-]{20,}", re.ASCII
        ),
        [
            _make_regex_labeler("key_prefix", r"^(AKIA|AIza|ghp_|sk[-_]|xox[bp]-)"),
            _make_context_labeler("apikey bearer key passwd password secret token"),
            _PLACEHOLDER_LABELER,
            _NON_PII_LABELER,
        ],
    ),
    "birth_date": PiiKind(
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
        [
            _make_context_labeler(
                "birth birthday born dob geboren nacimiento naissance"
            ),
            _NON_PII_LABELER,
        ],
    ),
    "address": PiiKind(
        re.compile(rf"\b[0-9]{{1,5}}[A-Z]?(?: {_CAPITAL}{_SMALL}+){{2,4}}\b"),
        [
            _make_gazetteer_labeler("street", _STREET_TYPES),
            _make_context_labeler("address adresse live lives"),
            _NON_PII_LABELER,
        ],
    ),
    # Match the second word in a lookahead so that it can also start the next candidate.
    "name": PiiKind(
        re.compile(rf"{_CAPITAL}(?<!\w.){_SMALL}+ (?=({_CAPITAL}{_SMALL}+)\b)"),
        [
            _make_gazetteer_labeler("given_name", _GIVEN_NAMES, slice(1)),
            _make_gazetteer_labeler("surname", _SURNAMES, slice(1, None)),
            _make_gazetteer_labeler("no_name", _NAME_STOPWORDS, personal=False),
            _make_context_labeler(
                "author contact dear dr frau herr madame monsieur mr mrs ms name signed"
            ),
        ],
        in_prose=True,
    ),
}


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost matches for each PII kind, skipping any that fail its ``certain`` check."""
    lines = list(_find_candidate_lines(text))
    for name, kind in PII_KINDS.items():
        for search_start, search_end in [(0, len(text))] if kind.in_prose else lines:
            for match in kind.pattern.finditer(text, search_start, search_end):
                start = match.start()
                end = match.end(match.lastindex or 0)
                context = _WORD_PATTERN.findall(
                    text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
                )
                words = _WORD_PATTERN.findall(text[start:end].lower())
                span = Span(
                    name, start, end, text[start:end], words, context[-_CONTEXT_WORDS:]
                )
                if kind.certain is None or kind.certain(span):
                    yield span


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _DIGIT_OR_AT_PATTERN.search(text, end):
        end = text.find("\n", match.start()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end
