"""Typed content parts of a chat turn, and the visitor protocol for dispatching on them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from itertools import groupby
from typing import Protocol

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double,"
    " pages: int>"
)


class PartVisitor(Protocol):
    def text(self, part: "Text") -> None: ...

    def image(self, part: "Image") -> None: ...

    def audio(self, part: "Audio") -> None: ...

    def document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {None: Text, "text": Text, "image": Image, "audio": Audio}


def parse_parts(records: Iterable[Mapping | None] | None) -> list[Part]:
    """Parse ``PART_SCHEMA`` records, treating null types as text and unknown types as documents.

    Null records are skipped. Adjacent text parts are concatenated so that a control token split
    across them is still detected and escaped.
    """
    parts = []
    non_null = filter(None, records or ())
    for part_cls, group in groupby(
        non_null, lambda record: _PART_TYPES.get(record["type"], Document)
    ):
        if part_cls is Text:
            parts.append(Text("".join(record["text"] or "" for record in group)))
        else:
            parts += [
                part_cls(*(record[field.name] for field in fields(part_cls)))
                for record in group
            ]
    return parts
