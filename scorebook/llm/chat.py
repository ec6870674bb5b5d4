"""Tokenize conversations into token ids with a loss mask.

Each turn is formatted as ``<s>`` role ``<|text|>`` text ``</s>``. Roles and texts are encoded
separately as ordinary text, and the three markers are inserted as reserved ids beyond the
vocabulary. As a result, user input cannot inject a marker and no token crosses a mask boundary.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, greatest, lit
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.byte_pairs import SPLIT_PATTERN, encode_ordinary_text
from scorebook.llm.texts import lengths_to_offsets, sanitize_text
from scorebook.operators.joins import join_lookup
from scorebook.operators.ordered import RANGE_COLUMN, OrderedGroups
from scorebook.sources.storage import staged

# Conversations are partitioned across tasks in ranges of TURNS_PER_PART turn numbers. An output
# row ends with the turn that brings its size to at least CHARS_PER_ROW characters.
TURNS_PER_PART = 1024
CHARS_PER_ROW = 1 << 20

# Each chunk is formatted by one task: a whole part, or a range of a part skewed by duplicate turn numbers.
_PART_KEYS = ("conv_id", "part")
_CHUNK_KEYS = (*_PART_KEYS, "first_piece")
_TURN_ORDER = ("turn", "role", "text")
_PIECES_PER_CHUNK = 1 << 32

_POSITION_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "piece": pa.int64(),
    "whole": pa.bool_(),
}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_FIELDS = {
    "n_turns": pa.int64(),
    "loss_chars": pa.int64(),
    "formatted_chars": pa.int64(),
}
_DECODED_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, **_COUNT_FIELDS, "turns": pa.binary(), "loss": pa.binary()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        **_COUNT_FIELDS,
        "turns_sha256": pa.string(),
        "loss_sha256": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers and the roles whose text contributes to the loss.

    ``foreign_controls`` are markers used by other templates. They are escaped as well, so that the
    decoded text is safe to pass to tools that parse them.
    """

    markers: tuple[str, str, str] = ("<s>", "<|text|>", "</s>")
    foreign_controls: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which can appear in escaped text."""
        return self.markers + self.foreign_controls

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        escaped = text.replace("\\", "\\\\")
        for control in self.controls:
            while control in escaped:
                escaped = escaped.replace(control, f"{control[0]}\\{control[1:]}")
        return escaped

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


class ChatCodec:
    """Encodes and decodes conversation turns using a chat template and a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], template: ChatTemplate):
        self.template, self._ranks = template, ranks
        self.first_reserved = max(ranks.values()) + 1
        special_tokens = {
            marker: self.first_reserved + i for i, marker in enumerate(template.markers)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``(role, text)`` turns and return their token ids and loss mask."""
        start, separator, end = ([self.first_reserved + i] for i in range(3))
        segments = []
        for role, text in turns:
            segments += [start, self._encode(role), separator, self._encode(text), end]
        offsets = lengths_to_offsets(np.array([len(segment) for segment in segments]))
        is_loss_turn = np.array(
            [role in self.template.learned_roles for role, _ in turns]
        )

        # Build the mask from a difference array: +1 where a loss span starts and -1 where it ends.
        loss_segments = np.flatnonzero(is_loss_turn) * 5 + 3
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        deltas[offsets[loss_segments]] += 1
        deltas[offsets[loss_segments + 1 + self.template.learn_turn_end]] -= 1
        ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])
        return ids, np.cumsum(deltas[:-1]) > 0

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into ``(role, text)`` turns."""
        markers = np.flatnonzero(ids >= self.first_reserved).reshape(-1, 3).tolist()
        return [
            (self._decode(ids[a + 1 : b]), self._decode(ids[b + 1 : c]))
            for a, b, c in markers
        ]

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text selected by the loss mask, excluding markers."""
        return self._decode(ids[mask & (ids < self.first_reserved)])

    def _encode(self, text: str) -> list[int]:
        return encode_ordinary_text(
            self.template.escape(text), self.encoding, self._ranks
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self.template.unescape(self.encoding.decode(ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE vocabulary from a file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def format_conversations(
    turns_df: DataFrame,
    ranks_file: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    chars_per_row: int = CHARS_PER_ROW,
) -> DataFrame:
    """Build ``token_ids`` and ``loss_mask`` for each ``conv_id`` from its rows, ordered by ``turn``.

    A conversation normally produces one row, flagged ``whole``. Very long ones are split at turn
    boundaries into rows ordered by ``part`` and ``piece``, so that no task or row holds all of it.
    This applies even if all turn numbers are equal or null. Piece numbers may have gaps.

    Every input row is a turn, including duplicates. Null roles and texts become empty strings, null
    turn numbers sort last, ties are broken by role and then text, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        call_function("div", greatest(turn_number, lit(0)), lit(turns_per_part)).alias(
            "part"
        ),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Add a sentinel row (null turn) to a conversation's first part to signal that more parts follow.
    first_chunk_cols = lit(0).alias("part"), lit(0).alias("first_piece")
    sentinel_df = (
        normalized_df.where("part > 0").select("conv_id", *first_chunk_cols).distinct()
    )
    encode_fn = partial(
        _encode_batches,
        _broadcast_ranks(turns_df.sparkSession, ranks_file),
        template,
        chars_per_row,
    )
    return (
        _split_skewed_parts(normalized_df, 2 * turns_per_part)
        .unionByName(sentinel_df, allowMissingColumns=True)
        .repartition(*_CHUNK_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS, *_TURN_ORDER)
        .mapInArrow(encode_fn, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def compute_conversation_digests(
    formatted_df: DataFrame, ranks_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode formatted conversations into counts and digests for validation against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask.
    ``formatted_chars`` is the decoded length, including markers and escapes. Hashing is sequential,
    so the rows of a very long conversation stream through a single task, one at a time.
    """
    decode_fn = partial(
        _decode_batches,
        _broadcast_ranks(formatted_df.sparkSession, ranks_file),
        template,
    )
    return (
        formatted_df.select(*_FORMATTED_SCHEMA.names)
        .mapInArrow(decode_fn, from_arrow_schema(_DECODED_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )


def _split_skewed_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add the ``first_piece`` chunk key, splitting parts larger than ``max_turns`` into ordered ranges."""
    skewed_keys_df = (
        df.groupBy(*_PART_KEYS)
        .count()
        .where(col("count") > max_turns)
        .select(*_PART_KEYS)
    )
    if skewed_keys_df.isEmpty():
        return df.withColumn("first_piece", lit(0))
    # Materialize the keys so that Spark knows the table is small and can join without shuffling skewed rows.
    skewed_keys_df = staged(skewed_keys_df, "crowded-parts")
    regular_df, skewed_df = (
        join_lookup(df, skewed_keys_df, _PART_KEYS, how) for how in ("anti", "semi")
    )
    ranged_df = OrderedGroups(_PART_KEYS, _TURN_ORDER).split(skewed_df)
    return regular_df.withColumn("first_piece", lit(0)).unionByName(
        ranged_df.withColumn(
            "first_piece", (col(RANGE_COLUMN) + 1) * _PIECES_PER_CHUNK
        ).drop(RANGE_COLUMN)
    )


def _broadcast_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_ranks(ranks_file))


def _encode_batches(
    ranks: Broadcast,
    template: ChatTemplate,
    chars_per_row: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_rows() -> Iterator[tuple[tuple, int]]:
        codec = None
        for (conv_id, part, first_piece), rows in groupby(
            _rows(batches), itemgetter(*_CHUNK_KEYS)
        ):
            codec = codec or ChatCodec(ranks.value, template)
            first_row = next(rows)
            has_more_parts = first_row["turn"] is None
            pieces = _split_into_pieces(
                rows if has_more_parts else chain([first_row], rows), chars_per_row
            )
            with_next = pairwise(chain(pieces, [None]))
            for piece, (turns, next_turns) in enumerate(with_next, first_piece):
                is_whole = not (part or piece or has_more_parts or next_turns)
                ids, mask = codec.assemble(turns)
                yield (conv_id, part, piece, is_whole, ids, mask), len(ids)

    return _to_record_batches(encode_rows(), _FORMATTED_SCHEMA)


def _split_into_pieces(
    rows: Iterable[dict], target_chars: int
) -> Iterator[list[tuple[str, str]]]:
    return _chunk_by_size(
        (((row["role"], row["text"]), len(row["text"]) + 1) for row in rows),
        target_chars,
    )


def _decode_batches(
    ranks: Broadcast, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each row into its transcript and loss text, or their digests if it is a whole conversation."""

    def decode_rows() -> Iterator[tuple[tuple, int]]:
        codec = None
        for batch in batches:
            codec = codec or ChatCodec(ranks.value, template)
            positions = batch.select(list(_POSITION_FIELDS)).to_pylist()
            arrays = (
                batch[name].to_numpy(False) for name in ("token_ids", "loss_mask")
            )
            for position, ids, mask in zip(positions, *arrays):
                turns, loss_text = codec.turns(ids), codec.learned_text(ids, mask)
                counts = (
                    len(turns),
                    len(loss_text),
                    len(codec.encoding.decode(ids.tolist())),
                )
                payloads = [
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
                    loss_text.encode(),
                ]
                if position["whole"]:
                    payloads = [
                        hashlib.sha256(payload).digest() for payload in payloads
                    ]
                yield (*position.values(), *counts, *payloads), len(payloads[0])

    return _to_record_batches(decode_rows(), _DECODED_SCHEMA)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_rows() -> Iterator[tuple[tuple, int]]:
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            counts = dict.fromkeys(_COUNT_FIELDS, 0)
            hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
            for row in rows:
                for name in counts:
                    counts[name] += row[name]
                for name, hasher in hashers.items():
                    hasher.update(row[name])
            digests = [
                row[name] if row["whole"] else hashers[name].digest()
                for name in hashers
            ]
            yield (conv_id, *counts.values(), *map(bytes.hex, digests)), 128

    return _to_record_batches(aggregate_rows(), _DIGEST_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _chunk_by_size(
    sized_items: Iterable[tuple[tuple, int]], target_size: int
) -> Iterator[list[tuple]]:
    """Group consecutive items into chunks, emitting each once its total size reaches ``target_size``."""
    chunk, total_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        total_size += size
        if total_size >= target_size:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    sized_rows: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for rows in _chunk_by_size(sized_rows, CHARS_PER_ROW):
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
