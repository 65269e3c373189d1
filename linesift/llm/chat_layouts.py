"""Normalize chat records with different layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages[].role``. It
maps to a declarative ``Layout``, so supporting a new source only requires a new layout entry.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linesift.llm.frames import unwrap_documents

_CONVERTED_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)
_FINGERPRINT_CACHE_SIZE = 2**16


@dataclass(frozen=True)
class TurnRule:
    """Extract one fixed-role turn if any of ``paths`` exists, joining texts with a blank line."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        texts = [
            _as_text(value)
            for path in self.paths
            for value in get_values_at_path(record, path)
        ]
        if texts:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessagesRule:
    """Extract one turn per element at ``path``. ``role`` and ``text`` are paths within it."""

    path: str
    role: str
    text: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for message in get_values_at_path(record, self.path):
            role = "".join(map(_as_text, get_values_at_path(message, self.role)))
            texts = (
                _as_text(value)
                for path in self.text
                for value in get_values_at_path(message, path)
            )
            yield self.role_names.get(role, role), "".join(texts)


@dataclass(frozen=True)
class Layout:
    """Extraction ``rules`` for records that contain all ``required`` paths."""

    name: str
    required: tuple[str, ...]
    rules: tuple[TurnRule | MessagesRule, ...]


_SYSTEM_RULE = TurnRule("system", ("system", "system_prompt"))

LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_RULE,
            MessagesRule("messages[]", "role", ("content", "content[].text")),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_RULE,
            MessagesRule(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].role",),
        (
            _SYSTEM_RULE,
            MessagesRule(
                "contents[]", "role", ("parts[].text",), {"model": "assistant"}
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_RULE,
            TurnRule("user", ("instruction", "input", "context")),
            TurnRule("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_RULE,
            TurnRule("user", ("prompt",)),
            TurnRule("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_RULE,
            TurnRule("user", ("question",)),
            TurnRule("assistant", ("answer", "response")),
        ),
    ),
)


def get_field_paths(record: object) -> set[str]:
    """Return all field paths at any depth, using ``[]`` for list elements."""
    paths, stack = set(), [("", record)]
    while stack:
        path, node = stack.pop()
        paths.add(path.removeprefix("."))
        if isinstance(node, dict):
            stack += [(f"{path}.{name}", child) for name, child in node.items()]
        elif isinstance(node, list):
            stack += [(f"{path}[]", child) for child in node]
    return paths - {""}


def fingerprint(paths: set[str]) -> str:
    """Hash field paths into a schema fingerprint that ignores values, field order and list lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))


def get_values_at_path(record: object, path: str) -> list:
    """Return all values at ``path`` in ``record``, in order."""
    nodes = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        nodes = [
            node[name] for node in nodes if isinstance(node, dict) and name in node
        ]
        if name != segment:
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def normalize_turns(
    records_df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    The first matching layout is used. Each turn has a ``role`` and a ``text``, with nulls converted
    to empty strings. No rows are dropped: unmatched records get a null ``layout`` and no turns,
    and null or invalid JSON also gets a null fingerprint. Count rows by fingerprint to find
    missing layouts. Existing columns with the same names as the outputs are overwritten.
    """
    result_schema = StructType.fromDDL(_CONVERTED_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def convert_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        for texts in batches:
            if len(layout_cache) > _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            converted = [
                _convert_record(text, layouts, layout_cache)
                for text in texts.to_pylist()
            ]
            yield pa.array(converted, arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each pushed-down filter.
    converted = convert_records.asNondeterministic()(column)
    wrapped_df = records_df.select(
        F.struct("*").alias("document"), converted.alias("converted")
    )
    return unwrap_documents(
        wrapped_df, **{name: F.col("converted")[name] for name in result_schema.names}
    )


def _convert_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text or "")
    except (ValueError, RecursionError):
        return None, None, []
    paths = get_field_paths(record)
    key = fingerprint(paths)
    if key not in layout_cache:
        layout_cache[key] = next(
            (
                candidate
                for candidate in layouts
                if paths.issuperset(candidate.required)
            ),
            None,
        )
    layout = layout_cache[key]
    if layout is None:
        return key, None, []
    return (
        key,
        layout.name,
        [turn for rule in layout.rules for turn in rule.read(record)],
    )


def _as_text(value: object) -> str:
    """Convert a string, number or boolean to text. Return an empty string for other values.

    Unpaired surrogates in strings are replaced. Numbers and booleans are serialized as JSON.
    """
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return json.dumps(value) if isinstance(value, int | float) else ""
