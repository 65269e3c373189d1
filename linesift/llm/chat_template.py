"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from linesift.llm.frames import join_with_auto_broadcast, stage
from linesift.operators.skew import add_global_row_number

TURNS_PER_PART = 2**12

_ROLE_TO_LABEL = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
_LABEL_TO_ROLE = {label: role for role, label in _ROLE_TO_LABEL.items()}
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGEST_COLUMNS = ["turns_sha256", "loss_sha256"]
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as ``opener``, role label, ``separator``, escaped text and ``closer``.

    Escaping doubles each backslash and inserts one after the first character of each control string
    (the opener or closer, stripped of whitespace). This prevents text from injecting a turn.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not self.separator or any(
            len(marker) < 2 or "\\" in marker for marker in self.control_strings
        ):
            raise ValueError(
                "Markers need two characters and no backslash, and a separator one"
            )

    @property
    def control_strings(self) -> tuple[str, str]:
        return self.opener.strip(), self.closer.strip()

    def header(self, role: Column) -> Column:
        """Build the turn header. Nonstandard roles are URL-encoded and wrapped in parentheses."""
        label_map = F.create_map(
            *map(F.lit, chain.from_iterable(_ROLE_TO_LABEL.items()))
        )
        fallback_label = F.concat(F.lit("("), F.url_encode(role), F.lit(")"))
        label = F.coalesce(F.try_element_at(label_map, role), fallback_label)
        return F.concat(F.lit(self.opener), label, F.lit(self.separator))

    def escape(self, text: Column) -> Column:
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.control_strings)
        return F.regexp_replace(text, rf"\\|(?={marker_pattern}).", r"$0\\")

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        *turns, remainder = formatted_text.split(self.closer)
        if remainder or not all(turn.startswith(self.opener) for turn in turns):
            raise ValueError("The text was not formatted with this template")
        return [self._parse_turn(turn.removeprefix(self.opener)) for turn in turns]

    def _parse_turn(self, turn: str) -> tuple[str, str]:
        label, _, text = turn.partition(self.separator)
        return _LABEL_TO_ROLE.get(label) or unquote_plus(label[1:-1]), self.unescape(
            text
        )


MARKDOWN = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = MARKDOWN,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``text`` and ``loss_spans`` (code point offsets).

    Spans cover the text of trained roles, excluding markup. Conversations with more than
    ``turns_per_part`` rows are split across tasks and returned as multiple rows, to be concatenated
    in ascending ``part`` order. For all other conversations, ``part`` is null.

    Rows are ordered by ``turn`` (any sortable type, nulls last), then by ``role`` and ``text``.
    Null roles and texts become empty strings, duplicate rows are kept as separate turns, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    keyed_df = turns_df.select(F.struct("conv_id").alias("chat"), "turn", role, text)
    sort_keys = [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]
    header = template.header(F.col("role"))
    body = template.escape(F.col("text"))
    cumulative_window = (
        Window.partitionBy("chat")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered_df = (
        _assign_parts(keyed_df, sort_keys, turns_per_part)
        .withColumn("chat", F.struct("chat.conv_id", "part"))
        .repartition("chat")
        .withColumn("body", body)
        .withColumn("rendered", F.concat(header, "body", F.lit(template.closer)))
        .withColumn("size", F.length("body"))
        .withColumn(
            "stop",
            F.sum(F.length("rendered")).over(cumulative_window) - len(template.closer),
        )
    )
    span = F.struct((F.col("stop") - F.col("size")).alias("start"), "stop")
    spans = F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
    rendered_turns = F.sort_array(F.collect_list(F.struct("stop", "rendered")))[
        "rendered"
    ]
    return (
        rendered_df.groupBy("chat")
        .agg(
            F.array_join(rendered_turns, "").alias("text"),
            F.sort_array(spans).alias("loss_spans"),
        )
        .select("chat.*", "text", "loss_spans")
    )


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = MARKDOWN
) -> DataFrame:
    """Add ``turns`` and ``loss_text`` columns using only the formatted text and loss mask."""
    result_schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def parse_row(text: str, spans: list[dict]) -> tuple:
        loss_texts = (
            template.unescape(text[span["start"] : span["stop"]]) for span in spans
        )
        return template.parse(text), "".join(loss_texts)

    @F.arrow_udf(result_schema)
    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_row, texts.to_pylist(), spans.to_pylist()), arrow_type
        )

    parsed = parse_batch("text", "loss_spans")
    return formatted_df.withColumns(
        {name: parsed[name] for name in result_schema.names}
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = MARKDOWN
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to audit output against its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Only the parts of split conversations are shuffled
    as text; they are hashed incrementally in order.
    """

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(F.col("part").isNull(), F.sha2(text, 256)).otherwise(text)

    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts_df = parse_chats(formatted_df, template).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_unsplit(F.array_join(serialized_turns, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        hash_if_unsplit(F.col("loss_text")).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    schema = parts_df.drop("part").schema
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _merge_part_digests(parts)
            for _, parts in groupby(rows, itemgetter("conv_id"))
        )
        for batch_rows in batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(merge_parts, schema)


def _assign_parts(
    turns_df: DataFrame, sort_keys: list[Column], turns_per_part: int
) -> DataFrame:
    turn_counts_df = turns_df.groupBy("chat").count()
    skewed_keys_df = stage(
        turn_counts_df.where(F.col("count") > turns_per_part).select("chat")
    )
    null_part = F.lit(None).cast("bigint")
    if skewed_keys_df.isEmpty():
        return turns_df.withColumn("part", null_part)
    unskewed_df = join_with_auto_broadcast(
        turns_df, skewed_keys_df, ["chat"], "left_anti"
    ).withColumn("part", null_part)
    skewed_df = join_with_auto_broadcast(
        turns_df, skewed_keys_df, ["chat"], "left_semi"
    )
    numbered_df = add_global_row_number(skewed_df, [F.asc("chat"), *sort_keys], "part")
    return unskewed_df.unionByName(
        numbered_df.withColumn("part", F.floor(F.col("part") / turns_per_part))
    )


def _merge_part_digests(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    for part in parts:
        if part["part"] is None:
            return part
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
        for name in _DIGEST_COLUMNS:
            hashers[name].update(part[name].encode())
    return (
        part | counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
