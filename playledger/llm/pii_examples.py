"""Generate synthetic texts for training the tagger on common English context cues when no labelled data exists.

All names, numbers and secrets are random. Each text introduces some of them with a cue, repeats them
without one, and mixes in hard negatives: similar values that never follow a cue and are not labelled as PII.
"""

import string
from collections.abc import Iterator
from random import Random

from playledger.llm.pii_patterns import Span

# Context cues that precede an entity of each kind.
CUES = {
    "name": (
        *(
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Mr ",
            "Mrs ",
            "Ms ",
            "Dr ",
            "Dear ",
        ),
        *(
            "my name is ",
            "Name: ",
            "Author: ",
            "signed by ",
            "written by ",
            "Regards,\n",
            "Sincerely,\n",
        ),
    ),
    "handle": ("username: ", "username is ", "login: ", "user = "),
    "number": (
        "Phone: ",
        "Tel: ",
        "phone number is ",
        "SSN: ",
        "SSN ",
        "account number ",
        "passport number ",
    ),
    "secret": (
        "password: ",
        "password is ",
        'token = "',
        "secret: ",
        "api_key=",
        "API key: ",
        "Bearer ",
    ),
}
# Cues that assign a value, which may be lowercase. After any other cue, a lowercase word is ordinary text.
ASSIGNMENT_CUES = [
    (kind, cue)
    for kind in ("name", "handle", "secret")
    for cue in CUES[kind]
    if any(separator in cue for separator in (":", "=", " is "))
]
# Words that can follow a cue ending in "is" but are not values.
_NON_VALUE_WORDS = (
    "not",
    "the",
    "too",
    "required",
    "invalid",
    "incorrect",
    "wrong",
    "missing",
)
# Words that can follow a name cue but are not names.
_NON_NAME_WORDS = (
    "Sir",
    "Madam",
    "Team",
    "Customer",
    "Reader",
    "Friends",
    "All",
    "The",
)
_COMMON_WORDS = (
    "the",
    "and",
    "of",
    "to",
    "is",
    "by",
    "in",
    "was",
    "for",
    "with",
    "number",
    "key",
    "name",
)

Piece = tuple[str, str | None]


def annotated_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Generate ``count`` texts with their PII spans, leaving regex-detected formats unannotated."""
    generator = _ExampleGenerator(Random(seed))
    return (_build_annotated_text(generator.document()) for _ in range(count))


def lower_case_examples(count: int, seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """Generate texts like :func:`annotated_examples`, for values with no uppercase letters or digits."""
    generator = _ExampleGenerator(Random(seed))
    return (
        _build_annotated_text(generator.lower_case_document()) for _ in range(count)
    )


def _build_annotated_text(pieces: Iterator[Piece]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for piece, kind in pieces:
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(piece)))
        text += piece
    return text, spans


class _ExampleGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._values = {
            "name": self._name,
            "handle": self._handle,
            "number": self._number,
            "secret": self._secret,
        }

    def document(self) -> Iterator[Piece]:
        rng = self._random
        mentions = []
        weights = [len(cues) for cues in CUES.values()]
        for kind in rng.choices(list(CUES), weights, k=4):
            value = self._values[kind]()
            mentions.append(self._introduction(kind, value))
            mentions += [
                [(self._variant(kind, value), kind)]
                for _ in range(rng.choice((0, 0, 1, 2, 3)))
            ]
        for kind in rng.choices(list(CUES), weights, k=4):
            hard_negative = self._values[kind]()
            mentions += [
                [(self._variant(kind, hard_negative), None)]
                for _ in range(rng.choice((1, 1, 2, 4)))
            ]
        if rng.random() < 0.2:
            mentions.append(
                [(rng.choice(CUES["name"]) + rng.choice(_NON_NAME_WORDS), None)]
            )
        mentions.append([(str(rng.randrange(10 ** rng.randint(1, 6))), None)])
        return self._in_prose(mentions)

    def lower_case_document(self) -> Iterator[Piece]:
        rng, mentions = self._random, []
        for kind, cue in rng.choices(ASSIGNMENT_CUES, k=4):
            value = rng.choice(("", ".", "-", "_")).join(self._name().lower().split())
            mentions.append([(cue, None), (value, kind)])
            repeats = rng.choices(
                (value, value.capitalize()), k=rng.choice((0, 0, 1, 2))
            )
            mentions += [[(repeat, kind)] for repeat in repeats]
            if kind == "handle" and rng.random() < 0.3:
                mentions.append([(f"{value}@{self._word()}.example.com", None)])
            if cue.endswith(" is ") and rng.random() < 0.15:
                mentions.append([(cue + rng.choice(_NON_VALUE_WORDS), None)])
        if rng.random() < 0.5:
            name = self._name()
            mentions += [
                self._introduction("name", name),
                [(name.split()[-1].lower(), "name")],
            ]
        mentions.append([(f"{self._word()} is {rng.choice(_NON_VALUE_WORDS)}", None)])
        return self._in_prose(mentions)

    def _in_prose(self, mentions: list[list[Piece]]) -> Iterator[Piece]:
        rng = self._random
        rng.shuffle(mentions)
        for pieces in mentions:
            yield self._prose().capitalize() + rng.choice(
                (" ", " ", " ", ", ", ". ", ": ", "\n")
            ), None
            yield from pieces
            yield " " + self._prose() + rng.choice((". ", ".\n")), None

    def _introduction(self, kind: str, value: str) -> list[Piece]:
        """Return the value preceded by a cue, or embedded in an email address or phone number."""
        if kind == "handle" and self._random.random() < 0.3:
            return [(f"{value}@{self._word()}.example.com", None)]
        if kind == "number" and self._random.random() < 0.2:
            return [(f"+44 {value}", None)]
        return [(self._random.choice(CUES[kind]), None), (value, kind)]

    def _variant(self, kind: str, value: str) -> str:
        if kind == "name":
            return self._random.choice(
                (value, value, *value.split(), value.split()[-1].upper())
            )
        return (
            self._random.choice((value, value.replace("-", "")))
            if kind == "number"
            else value
        )

    def _prose(self) -> str:
        word_indices = range(self._random.randint(1, 3))
        return " ".join(
            self._random.choice((self._word(), self._random.choice(_COMMON_WORDS)))
            for _ in word_indices
        )

    def _word(self) -> str:
        syllables = (
            self._draw("bcdfghklmnprstvz", 1) + self._draw("aeiou", 1) for _ in range(7)
        )
        return "".join(syllables)[
            : self._random.choice((1, 2, 3, 4, 5, 5, 6, 6, 7, 8, 9, 13))
        ]

    def _name(self) -> str:
        return " ".join(
            (self._word() + self._draw("aeilnors", 2)).title()
            for _ in range(self._random.randint(1, 2))
        )

    def _handle(self) -> str:
        prefix = self._word() + self._random.choice(("", "_", "."))
        return prefix + self._draw(string.digits, self._random.randint(2, 4))

    def _number(self) -> str:
        group_sizes = self._random.choice(((3, 4), (3, 2, 4), (3, 3, 4), (9,), (12,)))
        return "-".join(self._draw(string.digits, size) for size in group_sizes)

    def _secret(self) -> str:
        alphabet = self._random.choice(
            (string.hexdigits[:16], string.ascii_letters + string.digits)
        )
        return self._draw(
            alphabet, self._random.choice((7, 11, 19, 31, 39))
        ) + self._draw(string.digits, 1)

    def _draw(self, alphabet: str, size: int) -> str:
        return "".join(self._random.choices(alphabet, k=size))
