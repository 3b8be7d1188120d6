"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

The merges of a BPE model need not be replayed over a whole text.  A
sequence of pieces is the model's encoding exactly when every two neighbours,
merged again on their own, come out as the same two pieces.  The encoder
finds all vocabulary matches with one Aho-Corasick pass, takes the longest
match at each position, checks it against the piece before it, falls back to
the next shorter piece, and steps back when none fits; a bit per position
remembers where no continuation exists, so no position is tried twice.

Merges never cross a boundary that no vocabulary piece spans, so texts are
encoded word by word and the ids of frequent words are kept.
"""

from __future__ import annotations

import codecs
import re
import struct
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from collospark.llm.workers import kept

SPACE = "▁"  # how the model writes a space
# Splits of a text and, finer, of a word; every part takes the spaces before it along.
WORDS = re.compile(rf"{SPACE}*(?:[^{SPACE}]+|\Z)")
RUNS = regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^{SPACE}\p{{L}}]+|\Z)")
WHOLE = re.compile(r"(?s).+")

# Memory that a worker spends on words it has encoded, and the pairs of pieces it remembers.
KEPT_BYTES = 72 * 1024 * 1024
KEPT_LENGTH = 48
KEPT_PAIRS = 300_000
ENTRY_BYTES = 100  # of a dict entry, beyond its key and value


class Pieces(dict):
    """Encoder of one model; as a dict, the ids of words as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__({"": b""})
        self.room = KEPT_BYTES
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        if any(self.model.is_unused(i) for i in ids) or not any(self.model.is_byte(i) for i in ids):
            raise ValueError("the model must be BPE with byte fallback and no unused pieces")
        plain = [i for i in ids
                 if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.byte_ids = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # Whether a split parts two neighbouring characters depends on these two
        # alone, so a split that parts no two characters of any piece is safe.
        inner = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        safe = [p for p in (RUNS, WORDS, WHOLE) if all(len(p.match(pair)[0]) == 2 for pair in inner)]
        self.runs, self.words = safe[0], WORDS if WORDS in safe else WHOLE
        self.pairs: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """The model's merges, replayed: best score first, leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when merged again; ``left`` may be empty."""
        fits = self.merge(left + right) == ([left, right] if left else [right])
        if len(self.pairs) < KEPT_PAIRS:
            self.pairs[left, right] = fits
        return fits

    def next_shorter(self, piece: str) -> str:
        """The longest vocabulary piece that ``piece`` starts with, or its first character; else empty."""
        found = self.shorter.get(piece)
        if found is None:
            found = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids),
                         piece[:1] if len(piece) > 1 else "")
            self.shorter[piece] = found
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of a word (characters outside the vocabulary stay single)."""
        longest = list(word)
        for end, piece in self.matches.iter(word):
            longest[end - len(piece) + 1] = piece
        size, pairs = len(word), self.pairs
        pieces: list[str] = []
        failed = bytearray(size + 1)
        at, last, piece = 0, "", longest[0]
        while True:
            end = at + len(piece)
            if not failed[end]:
                fits = pairs.get((last, piece))
                if fits is None:
                    fits = self.compatible(last, piece)
                if fits:
                    pieces.append(piece)
                    if end == size:
                        return pieces
                    at, last, piece = end, piece, longest[end]
                    continue
            piece = self.next_shorter(piece)
            while not piece:
                failed[at] = 1
                piece = self.next_shorter(pieces.pop())
                at -= len(last)
                last = pieces[-1] if pieces else ""

    def __missing__(self, word: str) -> bytes:
        runs = [r for r in self.runs.findall(word) if r]
        if len(runs) > 1:
            return self.keep(word, b"".join(map(self.__getitem__, runs)))
        ids: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return self.keep(word, struct.pack(f"<{len(ids)}i", *ids))

    def keep(self, word: str, ids: bytes) -> bytes:
        """Remember the ids of a word while there is room."""
        if self.room > 0 and len(word) <= KEPT_LENGTH:
            self[word] = ids
            self.room -= sys.getsizeof(word) + sys.getsizeof(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin or end ids; none for null and empty texts."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(self.model.Normalize(text)))), "<i4")


class Decoder:
    """What each id of a model stands for."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.control = {i for i in range(len(names)) if pieces.is_control(i)}
        self.spaced = {i for i, name in enumerate(names) if name.startswith(SPACE) and i not in self.control}
        self.texts = [name.replace(SPACE, " ").encode() for name in names]
        for i, name in enumerate(names):
            if i in self.control:
                self.texts[i] = b""
            elif pieces.is_unknown(i):
                self.texts[i] = " ⁇ ".encode()
            elif pieces.is_byte(i):
                self.texts[i] = bytes([int(name[1:-1], 16)])
        # Bytes that form no character decode to one replacement character each.
        codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that the model puts before a text is removed."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each byte")
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first in self.spaced else text

    def decode_arrays(self, arrays: pa.ListArray) -> Iterator[str]:
        """The text of each array of ids; only one array at a time becomes Python numbers."""
        values, ends = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        for first, end in zip(ends, ends[1:]):
            yield self.decode(values[first:end].tolist())


def read_model(path: str) -> bytes:
    """A model file's bytes; they are sent to the workers, which need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Piece ids (array of int) of each whole text; empty for null and empty texts."""
    shared = spark.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = kept(("pieces", hash(shared.value)), lambda: Pieces(shared.value))
        for texts in batches:
            ids = [pieces.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(text)


def decode_pieces(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text that each array of piece ids stands for; empty for null and empty arrays."""
    shared = spark.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = kept(("piece texts", hash(shared.value)), lambda: Decoder(shared.value))
        for arrays in batches:
            yield pa.array(decoder.decode_arrays(arrays), pa.string())

    return decode(ids)
