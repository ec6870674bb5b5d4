"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from scorebook.llm.texts import Words, lengths_to_offsets

ID_BYTES = 4

# Per-task word cache limit, in characters. Once it is full, uncached words are tokenized each time.
MAX_CACHED_CHARS = 4_000_000

_WORDS_PER_CALL = 256
_WORD_END = "</w>"
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_LOWERCASE_LETTERS = "[a-zß-öø-ÿ]+"
_PUNCTUATION = "[.,;:!?*#$%&)]"
_PROBE_TEXT = " It's 12,  Élan!! no\n\n13 .\t- Straße, A.B. x*#$%&) Fin;:?"


class TextEncoder:
    """Produces the same ids as the wrapped tokenizer, without adding special tokens.

    Some tokenizers ignore case and whitespace, split letters from punctuation and mark the end of
    each word. A text's ids are then the concatenated ids of its words, and cache lookups are much
    faster than tokenization. A probe text checks whether this fast path is valid; if not, the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, is_word_end: np.ndarray):
        self._tokenizer = tokenizer
        self._ends_word = is_word_end
        # Lowercase words can skip normalization and splitting, which cost as much as BPE merging.
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._alphabet = [
            chr(i) if i < 128 else to_byte_level(chr(i))[0][0] for i in range(256)
        ]
        self._known: dict[str, bytes] = {}
        self._room = MAX_CACHED_CHARS
        probe_ids, _ = self._word_by_word(pa.array([_PROBE_TEXT]))
        self._words_suffice = [probe_ids.tobytes()] == self._ids([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._words_suffice:
            return self._word_by_word(texts)
        return _concat_id_buffers(self._ids(texts.to_pylist()))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        # Normalize "Word," and "word." to "word" plus punctuation, which halves the vocabulary.
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^{_LETTERS}{_PUNCTUATION}*$"
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), f"{_PUNCTUATION}+$", r" \0"
        )
        parts = Words.of(pc.if_else(is_plain, normalized, words.vocabulary))
        encoded_parts = _concat_id_buffers(self._looked_up(parts.vocabulary))
        return _gather_text_ids(words, *_gather_text_ids(parts, *encoded_parts))

    def _looked_up(self, vocabulary: pa.Array) -> np.ndarray:
        words = vocabulary.to_numpy(zero_copy_only=False)
        id_buffers = np.fromiter(map(self._known.get, words), object, len(words))
        is_miss = np.equal(id_buffers, None)
        is_lower = pc.match_substring_regex(
            vocabulary, f"^{_LOWERCASE_LETTERS}$"
        ).to_numpy(False)
        for mask, tokenize in ((is_lower, self._ids_in_bulk), (~is_lower, self._ids)):
            id_buffers[is_miss & mask] = np.array(
                tokenize(words[is_miss & mask].tolist()), object
            )
        if self._room > 0:
            self._known.update(zip(words[is_miss], id_buffers[is_miss]))
            self._room -= sum(map(len, words[is_miss]))
        return id_buffers

    def _ids_in_bulk(self, words: list[str]) -> list[bytes]:
        """Tokenize lowercase words in batches, splitting the ids at end-of-word tokens."""
        buffers = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (encoding,) = self._merger.encode_batch_fast(
                [" ".join(batch).translate(self._alphabet)]
            )
            ids = array("I", encoding.ids).tobytes()
            ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
            spans = pairwise([0, *(ends * ID_BYTES).tolist()])
            buffers += (
                [ids[a:b] for a, b in spans]
                if len(ends) == len(batch)
                else self._ids(batch)
            )
        return buffers

    def _ids(self, texts: list[str]) -> list[bytes]:
        # Encode one text per call so that the tokenizer uses only this task's core.
        encode = self._tokenizer.encode_batch_fast
        encodings = (encode([text], add_special_tokens=False)[0] for text in texts)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def read_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """Load a tokenizer and a boolean mask of its end-of-word token ids.

    Broadcast the result so that all tasks on a worker share one instance, which the worker
    releases when it moves on to other work. Each discarded tokenizer leaks megabytes of memory.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocab.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
    ] = True
    return tokenizer, is_word_end


def _concat_id_buffers(
    buffers: np.ndarray | list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, buffers), np.int64, len(buffers)) // ID_BYTES
    return np.frombuffer(b"".join(buffers), np.uint32), lengths_to_offsets(lengths)


def _gather_text_ids(
    words: Words, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build per-text token ids and offsets from the ids and offsets of the vocabulary."""
    word_ids = pa.LargeListArray.from_arrays(offsets, ids).take(words.codes)
    return word_ids.values.to_numpy(), word_ids.offsets.to_numpy()[words.offsets]
