"""Exact byte-level BPE encoding that also handles very long words and runs of whitespace."""

import heapq

import regex
import tiktoken

# GPT-2-style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# On much longer words, tiktoken takes quadratic time and its regex engine overflows the stack.
LONG_WORD_CHARS = 1 << 14


def encode_ordinary_text(
    text: str, encoding: tiktoken.Encoding, ranks: dict[bytes, int]
) -> list[int]:
    """Encode text without special tokens, splitting it only at ``SPLIT_PATTERN`` boundaries."""
    if len(text) <= LONG_WORD_CHARS:
        return encoding.encode_ordinary(text)
    token_ids = []
    for word in (match[0] for match in regex.finditer(SPLIT_PATTERN, text)):
        is_long = len(word) > LONG_WORD_CHARS
        token_ids += (
            merged(word.encode(), ranks) if is_long else encoding.encode_ordinary(word)
        )
    return token_ids


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a word's BPE token ids, merging the lowest-ranked adjacent pair first (leftmost on ties)."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            end = ends[ends[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        # Skip stale heap entries. A token that was merged into its predecessor has its end set to 0.
        if 0 < (middle := ends[start]) < len(word) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
