"""Format conversations of typed parts as training text with a loss mask, using native DataFrame operations.

Python is used only to compute the digests of conversations too long to collect into one row.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugehouse.llm.content_parts import PartFlattener, text_to_parts
from gaugehouse.llm.frames import prepare, store

TURNS_PER_SEGMENT = 128

# A task holds several copies of a collected conversation in memory, at up to four bytes per character.
MAX_COLLECTED_CHARS = 8 << 20

_TOTAL_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: `opening`, the role, `divider`, the newline-separated parts, and `closing`.

    Every control string must start with `<` or `[` and contain neither after that. Control strings in a text or role
    are escaped by inserting a backslash after the first character, even if backslashes are already there. This
    prevents injection of markers and placeholders, leaves all other text unchanged, and is reversible.
    """

    opening: str = "<s>"
    divider: str = "<|says|>"
    closing: str = "</s>"
    placeholder: str = "<|%s|>"
    # Strings that the template does not emit, but that a tokenizer may treat as control tokens.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[<\[][^<\[\\\n]+", control) for control in self.controls
        ):
            raise ValueError(
                "A control string starts with < or [, and then holds no <, [, backslash or line break."
            )

    @property
    def controls(self) -> list[str]:
        """All control strings that must be escaped in text."""
        placeholders = [
            self.placeholder % kind for kind in ("image", "audio", "document")
        ]
        return [self.opening, self.divider, self.closing, *placeholders, *self.reserved]

    def escape(self, text: Column) -> Column:
        """A text that holds no control string."""
        return F.regexp_replace(text, self._first_character(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing `escape`."""
        return F.regexp_replace(text, self._first_character(r"\\++") + r"\\", "$1")

    def _first_character(self, backslashes: str) -> str:
        return f"({'|'.join(f'{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})' for c in self.controls)})"


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to single-part messages."""
    return turns.select(
        "conv_id", "turn", "role", text_to_parts(F.col("text")).alias("parts")
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    flattener: PartFlattener = PartFlattener(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, `parts`), shuffling their text only once.

    Returns one row per conversation and `segment`. A segment spans `turns_per_segment` turn numbers, so a very long
    conversation is spread over many tasks. Concatenating its segments in order gives the full text. Other columns:

    - `formatted`: the turns in order, with a placeholder for each attachment.
    - `loss_spans`: `start` and exclusive `end`, in code points, of the content of each turn by the trained role.
    - `attachments`: `turn`, `kind`, `uri` and `tokens` for each placeholder, in order.
    - `n_turns`, and `n_tokens`: the expanded size of all parts, plus four tokens per turn for markers and role.
    - `is_whole`: whether this is the conversation's only segment, so consumers need not collect any others.

    A null role or text is treated as empty, and null parts or part lists add no content. Messages with a null turn
    number come last, in the null segment. Messages with the same turn number, including duplicates, are all kept and
    ordered by role and content. Null ids form one conversation. Extra columns are ignored, and empty input gives an
    empty result.
    """
    if turns_per_segment < 1:
        raise ValueError("A segment holds at least one turn.")
    messages = messages.withColumn(
        "segment", F.expr(f"bigint(turn) div {turns_per_segment}")
    )
    # Flag multi-segment conversations with null-content marker rows. A join would shuffle the text a second time.
    turns = _render_turns(messages, template, flattener).unionByName(
        _split_conversation_segments(messages), allowMissingColumns=True
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "content", "attachments"
    )
    text = F.concat(
        F.lit(template.opening),
        "role",
        F.lit(template.divider),
        "content",
        F.lit(template.closing),
    )
    cumulative_length = F.sum(F.length(text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumn(
        "end", cumulative_length - len(template.closing)
    )
    span = F.struct((F.col("end") - F.length("content")).alias("start"), "end")
    turn = F.struct(
        "end",
        text.alias("text"),
        F.when(F.col("role") == template.trained_role, span).alias("loss"),
        "attachments",
    )
    segments = turns_with_offsets.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.when(F.isnotnull("content"), turn))).alias(
            "turns"
        ),
        F.count("content").alias("n_turns"),
        F.sum(F.col("tokens") + 4).alias("n_tokens"),
        F.every(F.isnotnull("content")).alias("is_whole"),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.loss").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_turns",
        "n_tokens",
        "is_whole",
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's unescaped `role` and `text`. Attachments remain placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, template.divider, 1),
            F.lit(len(template.opening) + 1),
        )
        text = F.substring_index(turn, template.divider, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.closing)), ""), parse_turn
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def digest_conversations(
    segments: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_gathered_chars: int = MAX_COLLECTED_CHARS,
) -> DataFrame:
    """Parse formatted conversations and compute digests for validating them against their source.

    Returns per `conv_id`: `n_turns`; `turns_sha256` over every role and text, each followed by a newline; `loss_chars`
    and `loss_sha256` over all text in the loss mask; and `formatted_chars`. Single-segment conversations are hashed
    before any shuffle, and others of up to `max_gathered_chars` are collected into one row. Spark's SHA-256 cannot be
    updated incrementally across rows, so longer ones are streamed through `hashlib` in segment order, batch by batch.
    """
    prepare(segments.sparkSession)
    formatted = F.col("formatted")
    is_whole = F.col("is_whole")
    parsed = segments.select(
        "conv_id",
        "segment",
        "is_whole",
        parse_turns(formatted, template).alias("turns"),
        F.array_join(
            extract_loss_texts(formatted, F.col("loss_spans"), template), ""
        ).alias("loss"),
        F.length(formatted).alias("formatted_chars"),
    )
    lines = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    text_cols = _digest_if(is_whole, lines).alias("lines"), _digest_if(
        is_whole, F.col("loss")
    ).alias("loss")
    total_cols = (
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        "formatted_chars",
    )
    hash_inputs = store(
        parsed.select("conv_id", "segment", "is_whole", *total_cols, *text_cols)
    )
    sizes = (
        hash_inputs.where(~is_whole)
        .groupBy(F.col("conv_id").alias("long_id"))
        .agg(F.sum("formatted_chars").alias("n"))
    )
    oversized = F.broadcast(sizes.where(F.col("n") > max_gathered_chars))
    join_condition = F.expr("conv_id <=> long_id")
    if oversized.isEmpty():
        return _compute_collected_digests(hash_inputs)
    collected = _compute_collected_digests(
        hash_inputs.join(oversized, join_condition, "left_anti")
    )
    streamed = (
        hash_inputs.join(oversized, join_condition, "left_semi")
        .withColumns({name: F.col(name).cast("binary") for name in ("lines", "loss")})
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("segment"))
        .mapInArrow(
            partial(_compute_streaming_digests, to_arrow_schema(collected.schema)),
            collected.schema,
        )
    )
    return collected.union(streamed)


def _digest_if(condition: Column, text: Column) -> Column:
    return F.when(condition, F.sha2(text, 256)).otherwise(text)


def _compute_collected_digests(segments: DataFrame) -> DataFrame:
    collected = segments.groupBy("conv_id", "is_whole").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.sort_array(
            F.collect_list(F.struct(F.isnull("segment"), "segment", "lines", "loss"))
        ).alias("segments"),
    )
    return collected.select(
        "conv_id",
        "n_turns",
        _digest_if(~F.col("is_whole"), F.array_join("segments.lines", "")).alias(
            "turns_sha256"
        ),
        "loss_chars",
        _digest_if(~F.col("is_whole"), F.array_join("segments.loss", "")).alias(
            "loss_sha256"
        ),
        "formatted_chars",
    )


def _compute_streaming_digests(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, lambda segment: segment["conv_id"]):
        turns_hash, loss_hash, totals = (
            hashlib.sha256(),
            hashlib.sha256(),
            dict.fromkeys(_TOTAL_COLUMNS, 0),
        )
        for segment in conv_segments:
            turns_hash.update(segment["lines"])
            loss_hash.update(segment["loss"])
            totals = {name: total + segment[name] for name, total in totals.items()}
        row = {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }
        yield pa.RecordBatch.from_pylist([row], schema)


def _split_conversation_segments(messages: DataFrame) -> DataFrame:
    """Return `conv_id` and `segment` for every segment of multi-segment conversations, without reading any text."""
    segments = messages.select("conv_id", "segment").distinct()
    split_flags = messages.groupBy(F.col("conv_id").alias("cut_id")).agg(
        F.expr(
            "min(segment) < max(segment) OR count(segment) BETWEEN 1 AND count(*) - 1 AS is_cut"
        )
    )
    return segments.join(
        split_flags.where("is_cut").hint("shuffle_hash"),
        F.expr("conv_id <=> cut_id"),
        "left_semi",
    )


def _render_turns(
    messages: DataFrame, template: ChatTemplate, flattener: PartFlattener
) -> DataFrame:
    parts = F.transform(
        F.array_compact(F.coalesce("parts", F.array())),
        lambda part: flattener.visit(part),
    )
    flattened = messages.select(
        "conv_id",
        "segment",
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        parts.alias("parts"),
    )

    def render_part(part: Column) -> Column:
        return F.coalesce(
            template.escape(part["text"]),
            F.format_string(template.placeholder, part["kind"]),
        )

    def to_attachment(part: Column) -> Column:
        return F.struct(
            "turn", *(part[name].alias(name) for name in ("kind", "uri", "tokens"))
        )

    return flattened.select(
        "conv_id",
        "segment",
        "turn",
        template.escape(F.coalesce("role", F.lit(""))).alias("role"),
        F.array_join(F.transform("parts", render_part), "\n").alias("content"),
        F.transform(
            F.filter("parts", lambda part: part["kind"] != "text"), to_attachment
        ).alias("attachments"),
        F.expr(
            "aggregate(parts.tokens, 0L, (total, tokens) -> total + tokens) AS tokens"
        ),
    )
