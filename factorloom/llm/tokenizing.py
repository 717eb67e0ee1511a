"""Batch tokenization and sentence boundary detection, encoding each distinct word only once."""

import codecs
import json
import re
import string
from array import array
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from factorloom.llm.arrays import to_binary_array, flatten_to_bytes

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 64

# A byte-level vocabulary maps printable bytes to themselves, and the others to code points from U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# The pre-tokenizer never splits a run of Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_GET_ID = attrgetter("id")


@dataclass(frozen=True)
class TokenizedBatch:
    """The concatenated token ids of a batch, with the offsets of its texts and of sentence starts within texts."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_starts: np.ndarray


def validate_tokenizer_definition(definition: str) -> None:
    """Fail unless a tokenizer file describes byte-level BPE, whose tokens never join two words."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = (
        config["normalizer"]
        or config["truncation"]
        or pre_tokenizer.get("add_prefix_space")
    )
    added_tokens_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if not splits_words or changes_text or config["padding"] or added_tokens_span_words:
        raise ValueError(
            "Packing needs a byte-level BPE tokenizer that neither normalizes nor pads its input"
        )


class WordTokenizer:
    """Tokenizer with a per-word cache. Produces the same ids as encoding whole texts without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = bytes(
            chr(byte) in string.punctuation and chr(byte) not in added_token_chars
            for byte in range(256)
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> TokenizedBatch:
        """Encode a batch of non-null texts."""
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets, self._marks)
        words = to_binary_array(data, boundaries).dictionary_encode()
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        encoded_words = [
            self._known.get(word) or self._learn(word)
            for word in words.dictionary.to_numpy(False)
        ]
        id_bytes, byte_offsets = flatten_to_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )

        word_offsets = byte_offsets // 4
        first_word_indices = np.searchsorted(boundaries, text_offsets)
        is_sentence_start = np.zeros(len(boundaries), bool)
        is_sentence_start[1:-1] = np.isin(data[boundaries[1:-1] - 1], list(b".!?")) | (
            data[boundaries[1:-1]] == ord("\n")
        )
        is_sentence_start[first_word_indices] = False
        return TokenizedBatch(
            id_bytes.view(np.uint32),
            word_offsets[first_word_indices],
            word_offsets[is_sentence_start],
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            ids = list(
                map(
                    _GET_ID,
                    self._merge(
                        codecs.charmap_decode(word, "strict", _BYTE_CHARACTERS)[0]
                    ),
                )
            )
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._known[word] = packed
        return packed


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, punctuation_table: bytes
) -> np.ndarray:
    """Return the byte offsets at which the pre-tokenizer always splits, regardless of context.

    These are text boundaries, a space or line feed after a visible character, and a byte flagged in
    ``punctuation_table`` after a lowercase Latin letter. Only ASCII and two-byte characters from U+00C0
    onwards are treated as visible.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_letter[1:] |= (
        (before[:-1] == 0xC3)
        & (before[1:] >= "ß".encode()[1])
        & (before[1:] != "÷".encode()[1])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & np.frombuffer(
        after.tobytes().translate(punctuation_table), bool
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
