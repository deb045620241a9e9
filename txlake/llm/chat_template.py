"""Rendering and parsing of the chat template.

    <s>[SYSTEM]...[/SYSTEM][INST]...[/INST][ANSWER]...</s>[ROLE]tool[/ROLE]...[/TURN]

Texts and roles are escaped by doubling backslashes and inserting a backslash after the first character of every
control string. Message content therefore cannot open or close a turn, and unescaping restores it exactly.
"""

import re
from collections.abc import Iterable, Iterator

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)

_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Renders turns with role markers. `reserved` lists extra strings to escape, e.g. a tokenizer's special tokens."""

    def __init__(self, reserved: Iterable[str] = ()):
        controls = [
            control for control in (*CONTROL_STRINGS, *reserved) if len(control) > 1
        ]
        self._first_characters = re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in `text`."""
        return self._first_characters.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's opening marker, escaped text and closing marker."""
        opening, closing = ROLE_MARKERS.get(role) or (
            ROLE_OPEN + self.escape(role) + ROLE_CLOSE,
            TURN_CLOSE,
        )
        return opening, self.escape(text), closing


def unescape(text: str) -> str:
    """Restore text escaped by `ChatTemplate.escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation."""
    parts = _CONTROL_PATTERN.split(formatted)
    for before, marker, after in zip(parts[0::2], parts[1::2], parts[2::2]):
        if marker == ROLE_CLOSE:
            yield unescape(before), unescape(after)
        elif marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(after)
