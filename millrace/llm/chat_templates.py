"""Render chat templates and locate each turn's span in the output.

A template is treated as a black-box function of the messages. Each prefix of a conversation is rendered, and the
difference between consecutive outputs is the latest turn. Rendering that turn with two different placeholder texts
gives the offsets of its content. No substring search is used, so text that repeats or imitates another turn cannot
cause a false match.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


class TurnSpan(NamedTuple):
    """Offsets of a turn (including its markers) and of its text, in code points with exclusive ends.

    The turn offsets are None if the template rewrites earlier output. The text offsets are None if it omits the text.
    """

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class RenderedConversation(NamedTuple):
    """A rendered conversation. `rewritten_by` is the 0-based index of the first turn that changed earlier output."""

    formatted: str
    turns: list[TurnSpan]
    rewritten_by: int | None


@dataclass(frozen=True)
class ChatTemplate:
    """A render function and the control strings (two or more characters each) that delimit turns in its output."""

    render: Callable[[Sequence[Message]], str]
    control_strings: tuple[str, ...]

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = [
            f"{re.escape(string[0])}(?={re.escape(string[1:])})"
            for string in self.control_strings
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, and double existing backslashes."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render_and_locate(self, messages: Sequence[Message]) -> RenderedConversation:
        """Escape and render the messages, and locate each turn's span in the output."""
        escaped = [
            Message(self.escape(role), self.escape(text)) for role, text in messages
        ]
        turns, previous = [], ""
        for index, (role, _) in enumerate(messages):
            current = self.render(escaped[: index + 1])
            if not current.startswith(previous):
                # Earlier offsets are no longer valid, so locate each text in the fully rendered conversation.
                rendered = self.render(escaped)
                spans = [
                    self._text_span(escaped, i, rendered) for i in range(len(escaped))
                ]
                turns = [
                    TurnSpan(message.role, None, None, *span)
                    for message, span in zip(messages, spans)
                ]
                return RenderedConversation(rendered, turns, index)
            text_span = self._text_span(escaped[: index + 1], index, current)
            turns.append(TurnSpan(role, len(previous), len(current), *text_span))
            previous = current
        return RenderedConversation(previous, turns, None)

    def _text_span(
        self, messages: list[Message], index: int, rendered: str
    ) -> tuple[int, int] | tuple[None, None]:
        probe_x, probe_y = (
            self.render(
                [
                    *messages[:index],
                    Message(messages[index].role, placeholder),
                    *messages[index + 1 :],
                ]
            )
            for placeholder in "xy"
        )
        prefix_len = _common_prefix_length(probe_x, probe_y)
        suffix_len = _common_prefix_length(probe_x[::-1], probe_y[::-1])
        affixes_match = rendered.startswith(probe_x[:prefix_len]) and rendered.endswith(
            probe_x[len(probe_x) - suffix_len :]
        )
        if (
            probe_x != probe_y
            and affixes_match
            and prefix_len + suffix_len <= len(rendered)
        ):
            return prefix_len, len(rendered) - suffix_len
        return None, None


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not right.startswith(left[:length])
    )


# Opening and closing markers for the standard roles. Any other role is named in a header.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_BEGIN = "<s>"
_ROLE_BEGIN = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[END]"
_MARKERS = (
    _BEGIN,
    _ROLE_BEGIN,
    _ROLE_END,
    _TURN_END,
    *(marker for pair in _ROLE_DELIMITERS.values() for marker in pair),
)


def _render_instruct(messages: Sequence[Message]) -> str:
    parts = [_BEGIN]
    for role, text in messages:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"{_ROLE_BEGIN}{role}{_ROLE_END}",
            _TURN_END,
        )
        parts += opening, text, closing
    return "".join(parts)


INSTRUCT = ChatTemplate(_render_instruct, _MARKERS)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _MARKERS))})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}


def parse_instruct(formatted: str) -> list[Message]:
    """Parse `INSTRUCT` output back into messages using only its markers."""
    parts = _MARKER_PATTERN.split(formatted)
    texts = [INSTRUCT.unescape(part) for part in parts[::2]]
    return [
        Message(_ROLE_BY_MARKER.get(marker, before), after)
        for before, marker, after in zip(texts, parts[1::2], texts[1:])
        if marker in _ROLE_BY_MARKER or marker == _ROLE_END
    ]
