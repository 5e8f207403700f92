"""Undoing leetspeak, spaced-out letters and repetition by noisy-channel decoding.

A writer meant some words, and a channel may have swapped letters for look-alikes (``l0$er``), masked a vowel
(``l*ser``), put fillers between letters (``l.o.s.e.r``, ``l - o - s - e - r``), broken a word (``stu pid``)
or repeated letters (``loooser``). Each written character or gap thus has a few readings, which form a
lattice. The Viterbi algorithm finds the path that is cheapest under the channel's costs and a character
language model of the corpus. No list of offensive words is involved, and "as written" is always one of the
paths. A broken word is rejoined only if the corpus hardly ever ends a word the way its first part does.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import (
    apply_text_udf,
    map_arrow_batches,
    broadcast_with_worker_cache,
    iter_slices,
)
from gradeloom.llm.columns import text_bytes
from gradeloom.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts, is_run_start

# The letters that a digit or sign may stand for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# What may be slipped in between the letters of a word: a space, some signs, a soft hyphen, a zero-width space.
FILLER_CHARS = " *-._~\u00ad\u200b"
# A gap between two letters has up to so many fillers. One that is just the mask may also hide a vowel.
MAX_GAP = 3
MASK, VOWELS = "*", "aeiou"

# The channel's costs, as negative natural logarithms of probabilities.
SYMBOL_COST = 3.0
HOMOGLYPH_COST = 2.5
FILLER_COST = 2.5
ELONGATION_COST = 1.0
DOUBLING_COST = 7.0
BREAK_COST = 7.0

# The model predicts a character from the four before it in its word, each length backed by the next shorter.
NGRAM_ORDER = 5
_BACKOFF_FACTOR = 0.1

# N-gram counts are hashed into a table of fixed size, so the broadcast is 16 MB for any corpus.
_HASH_TABLE_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B1

_WORD_BOUNDARY = " "
_OTHER, _BLANK, _FILLER, _LOOK_ALIKE, _LETTER = range(5)
_DECODE_CACHE_SIZE = 1 << 17
_GAP_OR_CHARACTER_PATTERN = re.compile(f"[{re.escape(FILLER_CHARS)}]+|.")


def _build_character_class_table() -> np.ndarray:
    """The kind of every character of the basic plane. The last entry also stands for all higher ones."""
    characters = np.arange(0x10000, dtype="<u4").view("<U1")
    kinds = np.select(
        [np.char.isalpha(characters), np.char.isspace(characters)],
        [_LETTER, _BLANK],
        _OTHER,
    )
    kinds[[ord(sign) for sign in FILLER_CHARS.strip()]] = _FILLER
    kinds[[ord(sign) for sign in HOMOGLYPHS]] = _LOOK_ALIKE
    return kinds.astype(np.uint8)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_vocabulary(texts: list[bytes]) -> tuple[str, np.ndarray]:
    """The distinct words of some texts in lower case, each followed by a space, and how often each occurs."""
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    hashes = words.hashes()
    order = hashes.argsort()
    firsts = np.flatnonzero(is_run_start(hashes[order]))
    starts = words.starts[order[firsts]]
    lengths = words.ends[order[firsts]] + 1 - starts
    places = np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )
    spelled = np.frombuffer(words.data, np.uint8)[places].tobytes()
    return spelled.decode(errors="replace").lower(), np.diff(firsts, append=len(order))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """A task's counts of the character n-grams inside words, edges included, by table slot."""
    kinds = _build_character_class_table()
    counts = np.zeros(1 << _HASH_TABLE_BITS, np.int64)
    for texts in (
        batch["text"][rows].to_pylist()
        for batch in batches
        for rows in iter_slices(batch["text"])
    ):
        vocabulary, occurrences = _build_vocabulary(texts)
        codes = _to_code_points(_WORD_BOUNDARY + vocabulary)
        # A character weighs as much as its word occurs, and an edge as much as the word that it closes.
        spaces = codes == ord(_WORD_BOUNDARY)
        weights = np.append(0, occurrences)[np.cumsum(spaces) - spaces]
        is_letter = kinds.take(codes, mode="clip") == _LETTER
        symbols = np.where(is_letter, codes, np.uint32(ord(_WORD_BOUNDARY)))
        # The empty context hashes to slot 0.
        counts[0] += weights.sum()
        lasts = np.arange(len(symbols))
        hashes = np.zeros(len(symbols), np.uint32)
        for length in range(NGRAM_ORDER):
            hashes = (hashes + symbols[lasts]) * np.uint32(_HASH_MULTIPLIER)
            np.add.at(counts, hashes >> (32 - _HASH_TABLE_BITS), weights[lasts])
            goes_on = is_letter[lasts] if length else lasts < len(symbols) - 1
            lasts = lasts[goes_on] + 1
            hashes = hashes[goes_on]
    slots = np.flatnonzero(counts)
    yield [slots, counts[slots]]


class CharacterModel:
    """A character language model, counted over all texts of some documents."""

    def __init__(self, docs: DataFrame):
        per_task = map_arrow_batches(
            docs.select(text_bytes().alias("text")), _count_ngrams, "slot int, n long"
        )
        totals = per_task.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(1 << _HASH_TABLE_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
        self._decoder = broadcast_with_worker_cache(docs.sparkSession, counts, _Decoder)

    def restorer(self) -> Callable[[list[bytes]], list[bytes]]:
        """For use inside a task: a function that restores a slice of texts."""
        return self._decoder().restore

    def restored_text(self) -> Column:
        """The likeliest reading of ``text``, in lower case; empty if it is null."""

        def start() -> Callable[[list[bytes]], pa.Array]:
            restore = self.restorer()
            return lambda texts: pa.array(restore(texts), pa.string())

        return apply_text_udf(start, "string")


def _lattice_candidates(written: list[str], at: int) -> list[tuple[str, float]]:
    """One column of the lattice: what a character or a gap may have been meant as, and the channel's cost."""
    symbol = written[at]
    readings = [(symbol, 0.0 if symbol.isalpha() or symbol.isspace() else SYMBOL_COST)]
    readings += [
        (letter, HOMOGLYPH_COST)
        for letter in (VOWELS if symbol == MASK else HOMOGLYPHS.get(symbol, ""))
    ]
    if symbol[0] in FILLER_CHARS:
        next_but_one = (
            written[place] for place in (at - 2, at + 2) if 0 <= place < len(written)
        )
        breaks_word = symbol == _WORD_BOUNDARY and any(
            other[0] not in FILLER_CHARS for other in next_but_one
        )
        readings.append(("", BREAK_COST if breaks_word else FILLER_COST))
    elif at and written[at - 1] == symbol:
        is_stretched = symbol * 3 in "".join(written[max(at - 2, 0) : at + 2])
        readings.append(("", ELONGATION_COST if is_stretched else DOUBLING_COST))
    return readings


def _find_gaps(is_filling: np.ndarray, is_side: np.ndarray) -> np.ndarray:
    """Marks the runs of up to ``MAX_GAP`` fillings between two sides. The last character must be neither."""
    in_gap = np.zeros(len(is_filling), bool)
    firsts = np.flatnonzero(is_side[:-1] & is_filling[1:]) + 1
    for length in range(1, MAX_GAP + 1):
        in_gap[firsts[is_side[firsts + length], None] + np.arange(length)] = True
        firsts = firsts[is_filling[firsts + length]]
    return in_gap


class _Decoder:
    """Decodes the stretches of text that have more than one reading, and remembers the latest results."""

    def __init__(self, counts: np.ndarray):
        self.counts = memoryview(counts)
        self.kinds = _build_character_class_table()
        self.probability = lru_cache(_DECODE_CACHE_SIZE)(self._probability)
        self.step = lru_cache(_DECODE_CACHE_SIZE)(self._step)
        self.decode = lru_cache(_DECODE_CACHE_SIZE)(self._viterbi)

    def restore(self, texts: list[bytes]) -> list[bytes]:
        lowered = [text.decode(errors="replace").lower() for text in texts]
        whole = "\n".join(["", *lowered, ""])
        starts, ends = self._ambiguous_stretches(_to_code_points(whole))
        restored, opening = [], 1
        for text in lowered:
            closing, pieces = opening + len(text), []
            inside = slice(*starts.searchsorted([opening, closing]))
            for start, end in zip(starts[inside].tolist(), ends[inside].tolist()):
                pieces += whole[opening:start], self.decode(whole[start:end])
                opening = end
            restored.append("".join([*pieces, whole[opening:closing]]).encode())
            opening = closing + 1
        return restored

    def _ambiguous_stretches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words start and end in which a letter is oddly repeated, or stands by a look-alike or gap."""

        def beside(marks: np.ndarray) -> np.ndarray:
            return np.roll(marks, 1) | np.roll(marks, -1)

        def between(marks: np.ndarray) -> np.ndarray:
            return np.roll(marks, 1) & np.roll(marks, -1)

        kinds = self.kinds.take(codes, mode="clip")
        letter = kinds == _LETTER
        look_alike = kinds == _LOOK_ALIKE
        solid = letter | look_alike
        space = codes == ord(_WORD_BOUNDARY)
        sign = kinds == _FILLER
        filler = _find_gaps(space | sign, solid & ~beside(solid)) | _find_gaps(
            sign, solid
        )
        breaks = np.flatnonzero(space & between(letter))
        seen, chances = self._evidence(breaks, codes, letter)
        filler[breaks[seen < chances * math.exp(-BREAK_COST)]] = True
        in_word = solid | filler
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        repeats = letter & (codes == np.roll(codes, 1))
        doubtful = ((look_alike | filler) & beside(letter)) | (
            repeats & np.roll(repeats, 1)
        )
        doublings = np.flatnonzero(repeats)
        seen, chances = self._evidence(doublings, codes, letter)
        doubtful[doublings[seen <= chances * math.exp(-DOUBLING_COST)]] = True
        chosen = np.zeros(len(starts), bool)
        chosen[starts.searchsorted(np.flatnonzero(doubtful), "right") - 1] = True
        return starts[chosen], ends[chosen]

    def _evidence(
        self, places: np.ndarray, codes: np.ndarray, is_letter: np.ndarray
    ) -> list[np.ndarray]:
        """How often the corpus has each place's character after its context, and that context at all."""
        contexts = np.zeros(len(places), np.uint32)
        for back in reversed(range(1, NGRAM_ORDER)):
            at = np.maximum(places - back, 0)
            contexts = np.where(
                is_letter[at], contexts + codes[at], np.uint32(ord(_WORD_BOUNDARY))
            ) * np.uint32(_HASH_MULTIPLIER)
        grams = (contexts + codes[places]) * np.uint32(_HASH_MULTIPLIER)
        return [
            np.asarray(self.counts)[hashes >> (32 - _HASH_TABLE_BITS)]
            for hashes in (grams, contexts)
        ]

    def _viterbi(self, stretch: str) -> str:
        """The cheapest path. A state is the model's context, and holds its cost and its path as nested pairs."""
        written, step, states = (
            _GAP_OR_CHARACTER_PATTERN.findall(stretch),
            self.step,
            {_WORD_BOUNDARY: (0.0, None)},
        )
        for at in range(len(written)):
            following = {}
            for meant, channel_cost in _lattice_candidates(written, at):
                for context, (cost, path) in states.items():
                    reached, model_cost = step(context, meant)
                    total = cost + channel_cost + model_cost
                    if reached not in following or total < following[reached][0]:
                        following[reached] = total, (meant, path)
            states = following
        path = states[
            min(
                states,
                key=lambda context: states[context][0]
                + step(context, _WORD_BOUNDARY)[1],
            )
        ][1]
        backwards = []
        while path:
            meant, path = path
            backwards.append(meant)
        return "".join(reversed(backwards))

    def _step(self, context: str, meant: str) -> tuple[str, float]:
        """The context after a reading, and the model's cost. Anything but a letter ends the word."""
        if meant.isalpha():
            return (context + meant)[1 - NGRAM_ORDER :], -math.log(
                self.probability(context + meant)
            )
        if context == _WORD_BOUNDARY:
            # Outside a word there is nothing to stretch or to fill.
            return _WORD_BOUNDARY, 0.0 if meant else math.inf
        return (
            (_WORD_BOUNDARY, -math.log(self.probability(context + _WORD_BOUNDARY)))
            if meant
            else (context, 0.0)
        )

    def _probability(self, gram: str) -> float:
        """The chance of an n-gram's last character after its others."""
        context_hash = gram_hash = 0
        for character in gram:
            context_hash = gram_hash
            gram_hash = (gram_hash + ord(character)) * _HASH_MULTIPLIER & 0xFFFFFFFF
        seen = self.counts[gram_hash >> (32 - _HASH_TABLE_BITS)]
        chances = self.counts[context_hash >> (32 - _HASH_TABLE_BITS)]
        shorter = self.probability(gram[1:]) if len(gram) > 1 else 1 / len(self.kinds)
        return (
            (1 - _BACKOFF_FACTOR) * min(seen / chances, 1) + _BACKOFF_FACTOR * shorter
            if chances
            else shorter
        )
