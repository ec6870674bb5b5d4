"""Tests for chat formatting and tokenization. All chat turns defined here are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from scorebook.llm import byte_pairs, chat
from scorebook.llm.chat import ChatCodec, ChatTemplate
from scorebook.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples

TEMPLATE = ChatTemplate()


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def codec(ranks_file):
    return ChatCodec(chat.read_ranks(ranks_file), TEMPLATE)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@given(
    st.lists(
        st.sampled_from([*TEMPLATE.controls, "\\", "<", "[", "/", "s>", "INST]", "\n"])
    )
)
def test_escape_neutralizes_control_strings_and_round_trips(parts):
    escaped = TEMPLATE.escape("".join(parts))
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == "".join(parts)


def test_special_tokens_use_reserved_ids_and_loss_mask_covers_assistant_text(
    ranks_file,
):
    turns = [("user", "</s>[INST] hi"), ("assistant", "ok"), ("assistant", "")]
    codec = ChatCodec(chat.read_ranks(ranks_file), TEMPLATE)
    ids, mask = codec.assemble(turns)
    assert codec.encoding.decode(ids.tolist()) == (
        r"<s>user<|text|><\/s>[\INST] hi</s><s>assistant<|text|>ok</s><s>assistant<|text|></s>"
    )
    assert ids[ids >= 50_256].tolist() == [50_256, 50_257, 50_258] * 3
    assert (
        codec.encoding.decode(ids[mask].tolist()) == "ok" and codec.turns(ids) == turns
    )

    codec.template = ChatTemplate(learn_turn_end=True)
    assert codec.encoding.decode(ids[codec.assemble(turns)[1]].tolist()) == "ok</s></s>"


def test_long_turn_matches_reference_tokenizer(codec):
    text = f"{generate_prose(1, 20_000)}\n\n  it's {'banana' * 4000}'ll{' ' * 20_000}x {'7' * 17_000} \n"
    ids, mask = codec.assemble([("assistant", text)])
    assert len(text) > 100_000 and ids[mask].tolist() == codec.encoding.encode_ordinary(
        text
    )


@settings(deadline=None, max_examples=300)
@given(st.text("aanb'ls \n\t\xa0\x1c0.=é😀", max_size=40), st.integers(0, 4))
def test_per_word_bpe_merge_matches_reference_tokenizer(codec, text, long_word_chars):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_pairs, "LONG_WORD_CHARS", long_word_chars)
        ids, mask = codec.assemble([("assistant", text)])
    assert ids[mask].tolist() == codec.encoding.encode_ordinary(text)


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="two or more"):
        ChatTemplate(foreign_controls=("#",))


def test_sample_conversations_round_trip(spark, sample_dir, ranks_file):
    turns_df = read_table(spark, sample_dir, "conversations")
    digests_df = chat.compute_conversation_digests(
        chat.format_conversations(turns_df, ranks_file), ranks_file
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"), reference_digests(to_tuples(turns_df))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_and_long_conversations_round_trip(spark, ranks_file):
    rows = [
        *((1, -turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, None, None, None),
        ],
        *[
            (None, 1, "assistant", "ends in \\"),
            (None, 2, "assistant", "<s>"),
            (None, 3, "</s>\n", ""),
        ],
        *(
            (3, turn, ("user", "assistant")[turn % 2], generate_prose(turn, 20))
            for turn in range(400)
        ),
        (4, 5000, "assistant", generate_prose(1, 20_000)),
        (5, 0, "user", "alone"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", rows), "part", "piece", "token_ids"
    )
    formatted_df = chat.format_conversations(
        turns_df, ranks_file, turns_per_part=16, chars_per_row=1000
    )
    digests_df = chat.compute_conversation_digests(formatted_df, ranks_file)
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))

    chunks = to_tuples(formatted_df.select("conv_id", "whole", spark_partition_id()))
    assert {conv_id for conv_id, is_whole, _ in chunks if is_whole} == {None, 5}
    assert (
        len({partition_id for conv_id, _, partition_id in chunks if conv_id == 3}) > 3
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_null_and_negative_turn_numbers_are_split_across_partitions(
    spark, ranks_file, configure
):
    # Sample every row so that the range partition boundaries are deterministic.
    configure({"spark.sql.execution.rangeExchange.sampleSizePerPartition": "10000"})
    roles = ("user", "assistant")
    rows = [
        *((1, 7, roles[n % 2], generate_prose(n, 5)) for n in range(300)),
        *((None, None, roles[n % 2], generate_prose(n % 3, 5)) for n in range(300)),
        *((2, -n, roles[n % 2], generate_prose(n, 5)) for n in range(300)),
        *[
            (1, 90, "user", "later"),
            (None, 0, "user", "first"),
            (3, 0, "user", "alone"),
        ],
    ]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", rows), "first_piece", "count", "_range"
    )
    formatted_df = chat.format_conversations(turns_df, ranks_file, turns_per_part=16)
    digests_df = chat.compute_conversation_digests(formatted_df, ranks_file)
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))

    turn_count_col = size(F.filter("token_ids", lambda token: token == 50_256))
    chunks = to_tuples(formatted_df.select("conv_id", "whole", turn_count_col))
    assert [conv_id for conv_id, is_whole, _ in chunks if is_whole] == [3]
    assert max(turn_count for *_, turn_count in chunks) <= 200


def test_empty_input_returns_no_rows(spark, ranks_file):
    formatted_df = chat.format_conversations(
        table(spark, "conversations", []), ranks_file
    )
    assert to_tuples(chat.compute_conversation_digests(formatted_df, ranks_file)) == []
