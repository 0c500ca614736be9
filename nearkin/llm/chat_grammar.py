r"""A chat template with a deterministic parser and a renderer that validates its output by round trip.

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

Within a role or text, a control token is escaped with a backslash after its "<", and one that already
looks escaped gets an additional backslash. A newline in a role is written as "<|newline|>".
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

START = "<|im_start|>"
END = "<|im_end|>\n"
NEWLINE = "<|newline|>"

MARKER = re.compile(r"<\|im_(?:start|end)\|>")
CONTROL_TOKEN_PATTERN = re.compile(r"<(\\*\|(?:im_start|im_end|newline)\|>)")
ESCAPED_TOKEN_PATTERN = re.compile(r"<\\(\\*\|(?:im_start|im_end|newline)\|>)")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the half-open character range of its text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    pass


def escape(content: str) -> str:
    return CONTROL_TOKEN_PATTERN.sub(r"<\\\1", content)


def unescape(content: str) -> str:
    return ESCAPED_TOKEN_PATTERN.sub(r"<\1", content)


def parse(rendered: str) -> Iterator[ParsedTurn]:
    """Parse turns from left to right, with no lookahead beyond the next marker."""
    position = 0
    while position < len(rendered):
        end_match = MARKER.search(rendered, position + len(START))
        if (
            not rendered.startswith(START, position)
            or not end_match
            or not rendered.startswith(END, end_match.start())
        ):
            raise ChatSyntaxError(f"No well-formed turn at character {position}.")
        role, line_break, text = rendered[
            position + len(START) : end_match.start()
        ].partition("\n")
        if not line_break:
            raise ChatSyntaxError(f"The turn at character {position} has no role.")
        turn = Turn(unescape(role.replace(NEWLINE, "\n")), unescape(text))
        yield ParsedTurn(turn, end_match.start() - len(text), end_match.start())
        position = end_match.start() + len(END)


def render(turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
    """Return text that parses back to exactly ``turns``, the parsed turns, and the number of escaped turns.

    Content is first rendered verbatim. Until the whole conversation round-trips, any turns that
    fail to round-trip on their own are escaped.
    """
    rendered_turns = [_render_turn(turn) for turn in turns]
    escaped_indices = set()
    while (
        parsed_turns := _parse_if_round_trips("".join(rendered_turns), turns)
    ) is None:
        failed_indices = {
            i
            for i, turn in enumerate(turns)
            if _parse_if_round_trips(rendered_turns[i], [turn]) is None
        }
        if failed_indices <= escaped_indices:
            raise ChatSyntaxError("Escaping does not make the conversation readable.")
        for i in failed_indices:
            role, text = map(escape, turns[i])
            rendered_turns[i] = _render_turn(Turn(role.replace("\n", NEWLINE), text))
        escaped_indices |= failed_indices
    return "".join(rendered_turns), parsed_turns, len(escaped_indices)


def _render_turn(turn: Turn) -> str:
    return f"{START}{turn.role}\n{turn.text}{END}"


def _parse_if_round_trips(
    rendered: str, expected_turns: Sequence[Turn]
) -> list[ParsedTurn] | None:
    """Return the turns parsed from ``rendered`` if they match ``expected_turns``, otherwise None."""
    try:
        parsed_turns = list(parse(rendered))
    except ChatSyntaxError:
        return None
    return (
        parsed_turns
        if [parsed.turn for parsed in parsed_turns] == list(expected_turns)
        else None
    )
