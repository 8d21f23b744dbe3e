"""Byte-level BPE ids, with the work on passages that documents share done once.

A rolling hash over the bytes decides where a text is cut, so equal passages are
cut alike wherever they stand, and a task encodes each distinct chunk once. A cut may
fall inside a word. Joins are therefore repaired: from each side of a cut the text
is encoded anew up to the first place where both sides must agree. Such a place is
a blank behind a visible ASCII character: no token spans it, and what stands on one
side never changes the tokens on the other. A chunk without one is encoded
together with its neighbours.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import text_blocks

# How byte-level BPE vocabularies of this family split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile(r"\s{50000,}")  # the pattern's look-ahead fails on runs of about a million
AGREED = re.compile(rb"(?<=[!-~])[\t-\r ]")
LAST_AGREED = re.compile(rb".*(?<=[!-~])(?=[\t-\r ])", re.DOTALL)
CHUNK_BITS = 11  # chunks have 2^11 bytes on average
LONGEST_KEPT, MOST_KEPT = 1 << 16, 1 << 24  # bytes of one chunk and of all chunks that a task remembers
SPREAD = np.random.default_rng(11).integers(0, 2 ** 32, 256, dtype=np.uint32)  # of byte values, for the rolling hash


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE files write each byte as a visible character; this maps the characters back."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes and decodes with a byte-level BPE tokenizer file; its special tokens in a text get their own ids.

    Merging by id equals merging by the file's merge list only when merged
    tokens were numbered in merge order, so other files are refused.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec.get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added) or spec["normalizer"]:
            raise ValueError("only tokenizers that leave texts as they are are supported")
        self.special = {t["content"]: t["id"] for t in added}
        self.specials = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True))) or '(?!)'})")
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("token ids do not follow the order of merges")
        self.merges = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in self.special.items()}
        self.known: dict[bytes, tuple[int, int, bytes]] = {}
        self.kept = 0

    def plain(self, text: str) -> bytes:
        """Ids of a text in which special tokens count as ordinary text, as little-endian unsigned 32-bit integers."""
        found = []
        start = 0
        for blanks in LONG_BLANKS.finditer(text) if len(text) >= 50000 else ():
            # The last blank of a run belongs to what follows; the others are one word.
            end = blanks.end() - (blanks.end() < len(text))
            run = self.merges._core_bpe.encode_single_piece(text[blanks.start():end].encode())
            found += [self.plain(text[start:blanks.start()]), np.array(run, dtype="<u4").tobytes()]
            start = end
        found.append(self.merges.encode_to_numpy(text[start:], disallowed_special=()).astype("<u4", copy=False).tobytes())
        return b"".join(found)

    def encode(self, text: str, encode=None) -> bytes:
        """Ids of a whole text; ``encode`` does the parts between special tokens."""
        parts = self.specials.split(text)
        return b"".join(np.uint32(self.special[part]).tobytes() if k % 2 else (encode or self.plain)(part) for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")

    def chunk(self, data: bytes) -> tuple[int, int, bytes]:
        """First and last place in a chunk where its neighbours must agree with it (-1: none), and the ids between them."""
        known = self.known.get(data)
        if known is None:
            first, last = AGREED.search(data), LAST_AGREED.match(data)
            known = (first.start(), last.end(), self.plain(data[first.start():last.end()].decode())) if first else (-1, -1, b"")
            if len(data) <= LONGEST_KEPT:
                self.kept += len(data) + len(known[2])
                if self.kept > MOST_KEPT:
                    self.known.clear()
                    self.kept = len(data) + len(known[2])
                self.known[data] = known
        return known

    def in_chunks(self, text: str) -> bytes:
        """The same ids as :meth:`plain`, chunk by chunk."""
        data = text.encode()
        edges = [0, *chunk_ends(data), len(data)]
        found, unsettled = [], []
        for start, end in zip(edges, edges[1:]):
            part = data[start:end]
            first, last, ids = self.chunk(part)
            if first < 0:
                unsettled.append(part)
                continue
            found += [self.plain(b"".join([*unsettled, part[:first]]).decode()), ids]
            unsettled = [part[last:]]
        return b"".join([*found, self.plain(b"".join(unsettled).decode())])


def chunk_ends(data: bytes) -> list[int]:
    """Where the rolling hash of the 16 bytes before a place says to cut, between whole characters."""
    values = np.frombuffer(data, dtype=np.uint8)
    rolling = SPREAD[values]
    for width in (1, 2, 4, 8):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint32(pow(2654435761, width, 2 ** 32))
        rolling = wider
    cut = np.flatnonzero(rolling[15:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 16
    return cut[values[cut] & 0xC0 != 0x80].tolist()


@lru_cache(maxsize=1)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text (little-endian unsigned 32-bit) and the text ``decoded`` from them.

    A null text counts as an empty one. Repeated rows each keep their row; other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches):
        pairs = byte_pairs(tokenizer_json)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch.column("text")):
                ids = [pairs.encode(t or "", pairs.in_chunks) for t in texts]
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())],
                                      ["doc_id", "ids", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary, decoded string")
