"""SentencePiece BPE ids through a table of each prefix's last token.

Byte-pair encoding merges, again and again, the neighbouring symbols whose
joined piece ranks best. The result can be read off without merging: a sequence
of pieces is the encoding of its text if every two neighbours, encoded on their
own, stay as they are. So the last piece of each prefix is the one piece that
ends there and stands such a test against the last piece of the prefix before
it, and the ids follow by walking the table backwards.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as sentencepiece_model

from churnscope.llm.staging import text_blocks

SPACE = "▁"  # how pieces write a blank
NORMAL, BYTE = 1, 6  # kinds of pieces in a model file
CACHED_WORDS = 250_000
CACHED_PAIRS = 400_000


class PieceEncoder:
    """Encodes and decodes with a SentencePiece BPE model that has byte fallback and leaves texts unnormalised."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("only BPE models with byte fallback, a leading blank and no normalisation are supported")
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.id_of = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id_of):
            raise ValueError("pieces must not hold a blank after another character")
        byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        self.bytes_of = [p.piece.encode() if p.type == NORMAL else b"" for p in spec.pieces]
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.id_of.items()}
        self.coded_bytes = {int(spec.pieces[i].piece[1:-1], 16): i.to_bytes(4, "little") for i in byte_ids}
        for byte, i in self.coded_bytes.items():
            self.bytes_of[int.from_bytes(i, "little")] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) > 1 and len(self.merged(piece)) == 1:  # others never come out of an encoding
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        # Merges never reach across the start of a blank, nor between two characters that no piece holds side by side.
        self.joined = {piece[k:k + 2] for piece in self.id_of for k in range(len(piece) - 1)}
        social = "".join(map(re.escape, sorted(set("".join(self.joined)) - {SPACE})))  # all others, such as line breaks, stay alone
        self.words = re.compile(f"{SPACE}*[{social}]+|{SPACE}+|[^{SPACE}]" if social else f"{SPACE}+|[^{SPACE}]", re.DOTALL)
        self.stays: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their joined text is encoded."""
        if len(self.stays) > CACHED_PAIRS:
            self.stays.clear()
        fits = self.stays[left, right] = left[-1] + right[0] not in self.joined or self.merged(left + right) == [left, right]
        return fits

    def word(self, text: str) -> list[str]:
        """The pieces of a text by its prefix table."""
        last = ["", *text]  # a character stands alone unless a longer piece fits
        stays, found = self.stays, -1
        for end, (size, piece) in self.automaton.iter(text):
            if end == found:
                continue
            before = end + 1 - size
            if before:
                fits = stays.get((last[before], piece))
                if not (self.compatible(last[before], piece) if fits is None else fits):
                    continue
            last[end + 1], found = piece, end
        pieces, end = [], len(text)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def ids(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers; unknown characters become their bytes."""
        known = self.known.get(word)
        if known is not None:
            return known
        if len(word) > 1 and word[-2:] not in self.joined:  # mostly a word and the mark behind it
            k = len(word) - 1
            while k > 1 and word[k - 2:k] not in self.joined:
                k -= 1
            known = b"".join(map(self.ids, (word[:k], *word[k:])))
        else:
            known = b"".join([self.coded.get(piece) or b"".join(self.coded_bytes[b] for b in piece.encode()) for piece in self.word(word)])
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known[word] = known
        return known

    def encode(self, text: str) -> bytes:
        """Ids of a whole text between the begin and end ids."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return np.uint32(self.begin).tobytes() + b"".join(map(self.ids, words)) + np.uint32(self.end).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids: pieces joined, blanks restored, the leading blank dropped."""
        joined = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(text: Column, model_path: str) -> Column:
    """Ids of a text column (null: as an empty text), begin and end ids included, as little-endian unsigned 32-bit integers."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        return pa.array([own.encode(t or "") for block in text_blocks(texts) for t in block], pa.binary())

    # Spark would otherwise encode once more for every expression that uses the ids.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The texts of a column of ids; null where the ids are null."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = encoder(model)
        return pa.array([own.decode(x.as_py()) if x.is_valid else None for x in ids], pa.string())

    return decode(ids)


def pieces_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the text ``decoded`` from them, in one step over bounded blocks of texts.

    A null text counts as an empty one. Repeated rows each keep their row; other columns are ignored.
    """
    model = Path(model_path).read_bytes()

    def run(batches):
        own = encoder(model)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch.column("text")):
                ids = [own.encode(t or "") for t in texts]
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())],
                                      ["doc_id", "ids", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary, decoded string")
