"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradeloom.llm.batches import broadcast_with_worker_cache
from gradeloom.llm.words import concat_or_empty, pack_leading_bytes, mix64

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Piece cache sizing (about 150 MB in total): log2 of the slot count, 64-bit words per key, and max cached token ids.
_CACHE_SLOT_BITS = 22
_CACHE_KEY_WORDS = 3
_MAX_CACHED_IDS = 1 << 23

# Lookup batch size, chosen to keep the working arrays in the CPU cache.
_PIECES_PER_LOOKUP = 1 << 14

# A word of Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")


def _build_byte_class_table(chars: str) -> bytes:
    """Build a translation table that maps the given ASCII characters to 1 and all other bytes to 0."""
    return bytes(chr(code) in chars for code in range(256))


_LETTER_TABLE = _build_byte_class_table(string.ascii_letters)
_VISIBLE_CHAR_TABLE = _build_byte_class_table(
    string.ascii_letters + string.digits + string.punctuation
)
_WHITESPACE_TABLE = _build_byte_class_table(" \n")
_PUNCTUATION_TABLE = _build_byte_class_table(".,;:!?")


def _byte_level_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    placeholders = map(chr, count(256))
    return "".join(
        chr(code) if chr(code).isprintable() and code != 32 else next(placeholders)
        for code in range(256)
    )


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _find_piece_starts(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits between a visible character and following whitespace, and between a letter and
    following punctuation. It also splits between a single newline and the next visible character.
    """
    is_letter, is_visible, is_space, is_punct = (
        np.frombuffer(data.translate(table), bool)
        for table in (
            _LETTER_TABLE,
            _VISIBLE_CHAR_TABLE,
            _WHITESPACE_TABLE,
            _PUNCTUATION_TABLE,
        )
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_visible[:-1] & is_space[1:]) | (is_letter[:-1] & is_punct[1:])
    # The two-byte characters from U+00C0 to U+023F are all letters, except for × and ÷.
    codes = np.frombuffer(data, np.uint8)
    lead, trail = codes[:-2], codes[1:-1]
    is_start[2:-1] |= (
        (lead >= 0xC3)
        & (lead <= 0xC8)
        & (trail != 0x97)
        & (trail != 0xB7)
        & (is_space | is_punct)[2:]
    )
    is_start[1:-1] |= is_start[:-2] & (codes[:-1] == ord("\n")) & is_visible[1:]
    return is_start


def _supports_piecewise_encoding(config: dict) -> bool:
    """Check whether encoding a text piece by piece gives the same token ids as encoding it whole."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_conflicting_tokens = any(
        any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        or _find_piece_starts(token["content"].encode()).any()
        or _PLAIN_WORD_PATTERN.fullmatch(token["content"])
        for token in config["added_tokens"]
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    return is_byte_level and not has_conflicting_tokens and not alters_text


class _PieceCache:
    """Fixed-size, direct-mapped cache from text pieces to token ids, with vectorized lookups.

    Each slot stores a piece's bytes and length as the key, so hits are exact, plus the location of its
    token ids in ``pool``. A new piece evicts the one in its slot. Pieces too long for a key are never cached.
    """

    def __init__(self, dtype: np.dtype):
        self.slots = np.zeros((1 << _CACHE_SLOT_BITS, _CACHE_KEY_WORDS + 1), np.uint64)
        self.pool = array(dtype.char)

    def ids_of(
        self, data: bytes, boundaries: np.ndarray, encode: Callable[[bytes], list[int]]
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids of the pieces and each piece's token count. ``data`` must be padded."""
        if len(self.pool) > _MAX_CACHED_IDS:
            self.slots[:], self.pool = 0, self.pool[:0]
        lengths = np.diff(boundaries)
        keys = np.zeros((_CACHE_KEY_WORDS, len(lengths)), np.uint64)
        for word_idx, key in enumerate(keys):
            long_enough = (
                np.flatnonzero(lengths > 8 * word_idx)
                if word_idx
                else slice(len(lengths))
            )
            key[long_enough] = pack_leading_bytes(
                data,
                boundaries[long_enough] + 8 * word_idx,
                lengths[long_enough] - 8 * word_idx,
            )
        keys[-1] |= lengths.view(np.uint64) << 56
        cacheable = lengths < 8 * _CACHE_KEY_WORDS
        slot_idx = (mix64(keys.sum(axis=0)) >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        *cached_keys, entries = self.slots.take(slot_idx, axis=0).T
        misses = np.flatnonzero(
            np.any([~cacheable, *map(np.not_equal, keys, cached_keys)], axis=0)
        )

        pieces = [
            data[start:end]
            for start, end in zip(
                boundaries[misses].tolist(), boundaries[misses + 1].tolist()
            )
        ]
        entries[misses] = self._learn(pieces, encode)
        to_cache = misses[cacheable[misses]]
        to_cache = to_cache[np.unique(slot_idx[to_cache], return_index=True)[1]]
        self.slots[slot_idx[to_cache]] = np.column_stack(
            [keys.T[to_cache], entries[to_cache]]
        )

        offsets = (entries >> 32).view(np.int64)
        counts = (entries & 0xFFFFFFFF).view(np.int64)
        ends = counts.cumsum()
        return (
            np.asarray(self.pool).take(
                np.repeat(offsets + counts - ends, counts) + np.arange(ends[-1])
            ),
            counts,
        )

    def _learn(
        self, pieces: list[bytes], encode: Callable[[bytes], list[int]]
    ) -> list[int]:
        """Encode the pieces into the pool and return each one's offset and token count, packed into one integer."""
        pool, entries = self.pool, dict.fromkeys(pieces)
        for piece in entries:
            ids = encode(piece)
            entries[piece] = len(pool) << 32 | len(ids)
            pool.fromlist(ids)
        return [entries[piece] for piece in pieces]


class DocumentEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each and adding no other tokens.

    Most words in a corpus are repeats. When the tokenizer allows it, texts are therefore split into pieces
    at pre-tokenizer boundaries and only cache misses are tokenized, with plain words passed directly to
    the BPE model. Other tokenizers receive whole texts. Both paths produce the same token ids.
    """

    def __init__(
        self, tokenizer_json: str, in_pieces: bool, end_id: int, special_as_text: bool
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.in_pieces = in_pieces
        self.end_id = end_id
        self.id_bits = max(self.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        self.dtype = np.dtype("H" if self.id_bits <= 16 else "I")
        self.alphabet = _byte_level_alphabet()
        self.model = self.tokenizer.model
        self.cache = _PieceCache(self.dtype)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's token count."""
        data = b"".join(texts)
        text_boundaries = np.cumsum([0, *map(len, texts)])
        is_boundary = (
            _find_piece_starts(data)
            if self.in_pieces
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_boundaries] = True
        boundaries = np.flatnonzero(is_boundary)
        padded = data + bytes(8 * _CACHE_KEY_WORDS)
        results = [
            self.cache.ids_of(
                padded,
                boundaries[batch_start : batch_start + _PIECES_PER_LOOKUP + 1],
                self._encode_piece,
            )
            for batch_start in range(0, len(boundaries) - 1, _PIECES_PER_LOOKUP)
        ]
        ids = concat_or_empty([ids for ids, _ in results], self.dtype)
        ends = np.concatenate([[0], *(counts for _, counts in results)]).cumsum()[
            boundaries.searchsorted(text_boundaries)
        ]
        return np.insert(ids, ends[1:], self.end_id), np.diff(ends) + 1

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if self.in_pieces and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self.model.tokenize(
                    charmap_decode(piece, "strict", self.alphabet)[0]
                )
            ]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, special_as_text: bool
) -> Callable[[], DocumentEncoder]:
    """Broadcast the tokenizer and return an encoder getter for tasks. The file only needs to exist on the driver."""
    if end_id < 0:
        raise ValueError("The end id must not be negative")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    in_pieces = _supports_piecewise_encoding(json.loads(tokenizer_json))

    def build_encoder(broadcast_json: str) -> DocumentEncoder:
        return DocumentEncoder(broadcast_json, in_pieces, end_id, special_as_text)

    return broadcast_with_worker_cache(spark, tokenizer_json, build_encoder)
