r"""The chat template: rendering turns as a single string and parsing them back.

    [SYSTEM]Be brief.[/SYSTEM][INST]What is <|image:1|>?[/INST][ANSWER]A cat.</s>

Any other role is rendered as ``[ROLE]tool[TEXT]...[/ROLE]``. A control token inside a text is
escaped with a backslash after its first character, as in ``<\/s>``, even if it already has
backslashes there. This prevents turn injection, guarantees a lossless round trip, and leaves
ordinary text unchanged.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from salesmart.llm.chat_parts import Audio, Document, Image, Part, Text

ASSISTANT = "assistant"
_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"
_TURN_MARKERS = [
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _ROLE_END,
]

_CONTROL_TOKEN_SUFFIXES = "|".join(
    re.escape(token[1:]) for token in [*_TURN_MARKERS, "<s>", "<|"]
)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?=\\*+(?:{_CONTROL_TOKEN_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*+(?:{_CONTROL_TOKEN_SUFFIXES}))")
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _TURN_MARKERS))})")


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn, leaving attachment placeholders in the text."""
    role_by_marker = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
    pieces = _MARKER_PATTERN.split(formatted)
    for marker, text in zip(pieces[1::2], map(unescape, pieces[2::2])):
        if marker == _ROLE:
            role_by_marker[_TEXT] = text
        elif marker in role_by_marker:
            yield role_by_marker[marker], text


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachments. A missing size counts as one tile, second or page."""

    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 512


class Transcript:
    """A visitor that renders turns as a single string and records loss spans and attachments.

    Offsets are in code points, end exclusive. Loss spans cover only assistant text, excluding
    turn markers and attachment placeholders.
    """

    def __init__(self, costs: TokenCosts):
        self.length = self.turns = self.marks = 0
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []
        self._costs = costs
        self._pieces: list[str] = []
        self._role = ""

    def __str__(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        opening, closing = _ROLE_MARKERS.get(role, (_TEXT, _ROLE_END))
        self._role = role
        if role not in _ROLE_MARKERS:
            self._mark(_ROLE)
            self.text(Text(role))
        self._mark(opening)
        for part in parts:
            part.accept(self)
        self._mark(closing)
        self.turns += 1

    def text(self, part: Text) -> None:
        self.texts.append(escape(part.text))
        span = self._write(self.texts[-1])
        if self._role == ASSISTANT and part.text:
            self.loss_spans.append(span)

    def image(self, part: Image) -> None:
        tiles_x, tiles_y = (
            _count_units(side, self._costs.tile_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, tiles_x * tiles_y * self._costs.per_tile)

    def audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, _count_units(part.seconds) * self._costs.per_second
        )

    def document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _count_units(part.pages) * self._costs.per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        start, end = self._write(f"<|{kind}:{len(self.attachments) + 1}|>")
        self.attachments.append(
            dict(type=kind, uri=uri, start=start, end=end, tokens=n_tokens)
        )

    def _mark(self, marker: str) -> None:
        self._write(marker)
        self.marks += 1

    def _write(self, piece: str) -> tuple[int, int]:
        self._pieces.append(piece)
        self.length += len(piece)
        return self.length - len(piece), self.length


def _count_units(amount: float | None, unit_size: int = 1) -> int:
    """Return the number of units, rounded up, or 1 if the amount is missing or out of range."""
    return math.ceil(amount / unit_size) if amount and 0 < amount < 2**31 else 1
