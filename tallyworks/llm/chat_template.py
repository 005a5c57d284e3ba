"""Chat template that defines turn markers, attachment placeholders and escaping rules."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``body_start``, content and ``turn_end``.

    Control strings in a role or text are escaped by inserting a backslash after their first character. This
    covers the template's own strings and the ``reserved`` ones that a tokenizer would treat as special tokens.
    Backslashes are doubled. Escaping is lossless and prevents content from injecting a turn or an attachment.

    An attachment counts as the number of tokens a model expands it to: one per square patch of side
    ``patch_pixels`` for images, ``tokens_per_second`` for audio and ``tokens_per_page`` for documents.
    """

    turn_start: str = "<|turn|>"
    body_start: str = "<|body|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if any(len(token) < 2 or "\\" in token for token in tokens) or len(
            set(tokens)
        ) < len(tokens):
            raise ValueError(
                "Control strings must differ, be longer than one character and hold no backslash."
            )
        suffixes = {token[start:] for token in tokens for start in range(1, len(token))}
        has_nested_token = any(
            inner in outer for inner in tokens for outer in tokens if inner != outer
        )
        if has_nested_token or any(
            token.startswith(tuple(suffixes)) for token in tokens
        ):
            raise ValueError(
                "No control string may overlap another, or a text could complete one with a marker."
            )

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.body_start,
            self.turn_end,
            *self.placeholders,
            *self.reserved,
        )

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation, omitting attachments."""
        placeholder_pattern = "|".join(map(re.escape, self.placeholders))
        for turn in formatted_text.split(self.turn_end)[:-1]:
            role, body = turn.removeprefix(self.turn_start).split(self.body_start)
            yield self.unescape(role), "".join(
                map(self.unescape, re.split(placeholder_pattern, body))
            )
