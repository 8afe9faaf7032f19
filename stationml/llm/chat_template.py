"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/TEXT]

Turn text is escaped by doubling backslashes and inserting a backslash after the first character
of each control string: ``</s>`` becomes ``<\\/s>``. Escaped text contains no control strings, so
it is never encoded as a special token.
"""

import re
from collections.abc import Iterable

BEGIN = "<s>"
# Opening and closing delimiters for the standard roles. Other roles are written out by name.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (BEGIN, *sum(TURN_DELIMITERS.values(), ()), ROLE, TEXT, END_TEXT)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in TURN_DELIMITERS.items()}

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape backslashes and control strings."""
    return re.sub(
        rf"\\|{_CONTROL_PATTERN}", lambda match: f"{match[0][0]}\\{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    """Reverse `escape`. Also works on concatenated escaped texts."""
    return re.sub(r"\\(.)", r"\1", text)


def render(
    turns: Iterable[Turn], begin: bool = True
) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the rendered string and each turn's (text start, text end, turn end) offsets."""
    parts, spans = [BEGIN if begin else ""], []
    offset = len(parts[0])
    for role, text in turns:
        opening, closing = TURN_DELIMITERS.get(role) or (
            ROLE + escape(role) + TEXT,
            END_TEXT,
        )
        parts += [opening, escape(text), closing]
        start = offset + len(opening)
        end = start + len(parts[-2])
        offset = end + len(closing)
        spans.append((start, end, offset))
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a string produced by `render` back into turns."""
    parts = re.split(f"({_CONTROL_PATTERN})", formatted)
    return [
        (_ROLE_BY_DELIMITER.get(delimiter) or unescape(before), unescape(after))
        for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2])
        if delimiter in _ROLE_BY_DELIMITER or delimiter == TEXT
    ]
