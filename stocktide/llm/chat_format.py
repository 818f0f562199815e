"""Convert chat and instruction records with different layouts to a common training format with a loss mask.

A record's schema *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a declarative :class:`Layout`, which maps fields to roles and texts. A :class:`ChatTemplate` then
renders the normalized turns, escaping any markers in the text so that the output can be parsed losslessly.

Conversion is a narrow transformation and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}

_FORMATTED_CHAT_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class TurnRule:
    """Rule for extracting one turn from a record, or one turn per element of the list at ``each``.

    Values at the ``text`` paths are joined with a blank line. The role is read from ``role_field`` if that is
    set, and is ``role`` otherwise. An ``optional`` turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_field: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Extraction rules for records with all ``required`` paths. ``roles`` maps source roles to canonical names."""

    name: str
    required: tuple[str, ...]
    rules: tuple[TurnRule, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[Turn]:
        for rule in self.rules:
            for item in _extract_values(record, rule.each) if rule.each else [record]:
                role = (
                    _extract_text(item, rule.role_field)
                    if rule.role_field
                    else rule.role
                )
                text = _extract_text(item, *rule.text)
                if text or not rule.optional:
                    yield Turn(self.roles.get(role, role), text)


_SYSTEM_PROMPT = TurnRule(("system",), SYSTEM, optional=True)
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_PROMPT,
            TurnRule(
                ("content", "content[].text"), role_field="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_PROMPT,
            TurnRule(("value",), role_field="from", each="conversations[]"),
        ),
        {"human": USER, "gpt": ASSISTANT},
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_PROMPT,
            TurnRule(("instruction", "input"), USER),
            TurnRule(("output",), ASSISTANT),
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (
            _SYSTEM_PROMPT,
            TurnRule(("prompt",), USER),
            TurnRule(("completion",), ASSISTANT),
        ),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that concatenates turns, wrapping each in its role's opening and closing ``markers``.

    A role without markers is rendered as ``other[0]``, the role name, ``other[1]``, the text and ``other[2]``.
    Role names and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of any marker or ``reserved`` string. The loss mask covers the texts of ``trained`` roles.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    reserved: tuple[str, ...] = ("<unk>",)
    trained: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        control_tokens = self._controls
        if len(set(openers)) < len(openers) or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "markers have two or more characters and no backslash, and no two roles open alike"
            )
        for left in control_tokens:
            for right in control_tokens:
                if (left != right and left in right) or any(
                    right.startswith(left[i:]) for i in range(1, len(left))
                ):
                    raise ValueError(
                        f"{left!r} and {right!r} can overlap, so turns could not be read back"
                    )

    @property
    def _controls(self) -> set[str]:
        return {
            *self.other,
            *self.reserved,
            *(marker for pair in self.markers.values() for marker in pair),
        }

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, sorted(self._controls)))})")

    def escape(self, text: str) -> str:
        return self._control_pattern.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss mask spans, as code point offsets with an exclusive end."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            opener, closer = self.markers.get(role) or (
                self.escape(role).join(self.other[:2]),
                self.other[2],
            )
            segments.append(opener + self.escape(text) + closer)
            if role in self.trained:
                spans.append(
                    (offset + len(opener), offset + len(segments[-1]) - len(closer))
                )
            offset += len(segments[-1])
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text back into turns. Raise ``ValueError`` if :meth:`render` could not have produced it."""
        roles = {opener: role for role, (opener, _) in self.markers.items()}
        segments = self._control_pattern.split(formatted)
        turns = []
        for before, marker, after in zip(segments[::2], segments[1::2], segments[2::2]):
            if marker in roles or marker == self.other[1]:
                turns.append(
                    Turn(
                        roles[marker] if marker in roles else self.unescape(before),
                        self.unescape(after),
                    )
                )
        if self.render(turns)[0] != formatted:
            raise ValueError("the text was not written with this template")
        return turns


def iter_field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a JSON value, regardless of its content. ``[]`` denotes list elements."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from iter_field_paths(element, f"{path}[]")


def _extract_values(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _extract_text(record: object, *paths: str) -> str:
    texts = (
        value
        for path in paths
        for value in _extract_values(record, path)
        if isinstance(value, str) and value
    )
    return "\n\n".join(texts).encode(errors="replace").decode()


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns``, ``formatted`` and ``loss_spans`` for the JSON in ``column``.

    The first matching layout is used. Unmatched records get only a fingerprint, which can be used to count them
    and identify missing layouts. All five columns are null for null or unparseable records. Null roles and texts
    become empty strings, numbers keep their JSON representation, and texts are never truncated. Duplicate rows
    are retained. Input columns are preserved unless an added column has the same name. Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_FORMATTED_CHAT_TYPE))
    def format_records(texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4096)
        def detect_layout(paths: frozenset[str]) -> tuple[str, Layout | None]:
            fingerprint = hashlib.blake2b(
                json.dumps(sorted(paths)).encode(), digest_size=8
            ).hexdigest()
            return fingerprint, next(
                (layout for layout in layouts if paths.issuperset(layout.required)),
                None,
            )

        def format_record(text: str | None) -> tuple:
            try:
                record = json.loads(text or "", parse_int=str, parse_float=str)
                fingerprint, layout = detect_layout(frozenset(iter_field_paths(record)))
            except (json.JSONDecodeError, RecursionError):
                fingerprint = layout = None
            if layout is None:
                return fingerprint, None, None, None, None
            turns = list(layout.turns(record))
            return fingerprint, layout.name, turns, *template.render(turns)

        return pa.array(
            [format_record(text) for text in texts.to_pylist()], _FORMATTED_CHAT_TYPE
        )

    formatted_col = format_records(col(column).cast("string"))
    return records.withColumns(
        {name: formatted_col[name] for name in _FORMATTED_CHAT_TYPE.names}
    )
