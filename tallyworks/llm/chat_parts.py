"""Typed chat message parts and a visitor that flattens them into a single string."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, fields
from typing import Protocol

from tallyworks.llm.chat_template import ChatTemplate


class PartVisitor(Protocol):
    """Visitor interface with one method per message part type."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass
class Text:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def typed_part(record: dict) -> Part:
    """Convert a struct to a part. Unknown types default to ``Document`` if ``uri`` is set, otherwise ``Text``."""
    part_type = _TYPES.get(record.get("type"), Document if record.get("uri") else Text)
    return part_type(*(record.get(field.name) for field in fields(part_type)))


class ConversationFlattener:
    """Visitor that concatenates turns and records the offsets of loss spans and attachments."""

    def __init__(self, template: ChatTemplate):
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._template = template
        self._written: list[str] = []
        self._length = 0
        self._pending_text: list[str] = []
        self._trained = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._trained = role in self._template.trained_roles
        self._write(
            self._template.turn_start
            + self._template.escape(role)
            + self._template.body_start
        )
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._write(self._template.turn_end)

    def visit_text(self, part: Text) -> None:
        self._pending_text.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size_or_default(dim) / self._template.patch_pixels)
            for dim in (part.width, part.height)
        )
        self._attach("image", self._template.image, part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: Audio) -> None:
        n_tokens = math.ceil(
            round(_size_or_default(part.seconds) * self._template.tokens_per_second, 6)
        )
        self._attach("audio", self._template.audio, part.uri, n_tokens)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            self._template.document,
            part.uri,
            _size_or_default(part.pages) * self._template.tokens_per_page,
        )

    def _attach(
        self, part_type: str, placeholder: str, uri: str | None, n_tokens: int
    ) -> None:
        self._flush_text()
        self.attachments.append(
            {
                "type": part_type,
                "uri": uri,
                "n_tokens": n_tokens,
                **self._write(placeholder),
            }
        )

    def _flush_text(self) -> None:
        """Escape and write buffered text parts together, since a control string may span adjacent parts."""
        text, self._pending_text = "".join(self._pending_text), []
        span = self._write(self._template.escape(text))
        if text and self._trained:
            self.loss_spans.append(span)

    def _write(self, text: str) -> dict:
        start, self._length = self._length, self._length + len(text)
        self._written.append(text)
        return {"start": start, "end": self._length}


def _size_or_default(value: float | None) -> float:
    """Return the size, defaulting to one pixel, second or page if it is missing or out of range."""
    return value if value is not None and 0 < value < 2**31 else 1
