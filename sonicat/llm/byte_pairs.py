"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The vocabulary comes as a rank file (one base64 token and its rank per line).
It is turned into a model of the tokenizers library, whose texts are characters
that stand for bytes. Any two neighbours whose joined bytes are a token may
merge, the lowest rank first, so every way to split a token in two is a merge.

Texts are split into words first, and no token crosses a word's edge. Few of the
words of a corpus are new, so a task encodes each one once and remembers it.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from sonicat.llm.words import text_slices
from sonicat.session import ship_package

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    lines = Path(path).read_bytes().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


@lru_cache(maxsize=4)
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of single words for a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = sorted((rank, ranks[token[:k]], ranks[token[k:]], name[token[:k]], name[token[k:]])
                    for token, rank in ranks.items() for k in range(1, len(token))
                    if token[:k] in ranks and token[k:] in ranks)
    model = BPE({name[t]: r for t, r in ranks.items()}, [m[3:] for m in merges], ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token id; nothing for an id without a token."""
    back = {c: b for b, c in enumerate(byte_characters())}
    table = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, number in tokenizer.get_vocab().items():
        table[number] = bytes(back[c] for c in token)
    return table


def decoded_text(ids: Iterable[int], table: list[bytes]) -> str:
    """Text of some token ids; a character that the first or last token cuts in two shows as U+FFFD."""
    return b"".join(table[i] for i in ids).decode("utf-8", "replace")


class _KnownWords:
    """The ids of each word met so far, and the places in the word where its tokens begin, both as bytes."""

    MOST_CHARACTERS = 16_000_000

    def __init__(self, tokenizer: Tokenizer, offsets: bool):
        self.offsets, self.size = offsets, 0
        self.encode = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
        self.ids: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Make sure that all these words are known; older ones are forgotten when they fill the memory."""
        if self.size > self.MOST_CHARACTERS:
            self.ids.clear()
            self.starts.clear()
            self.size = 0
        new = [w for w in words if w not in self.ids]
        for word, found in zip(new, self.encode(new, add_special_tokens=False)):
            ids = found.ids
            self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)
            if self.offsets:
                self.starts[word] = np.array([start for start, _ in found.offsets], np.int32).tobytes()
        self.size += sum(map(len, new))

    def starts_in(self, words: list[str]) -> np.ndarray:
        """The character at which each token of a text begins."""
        lengths = np.array([len(w) for w in words], np.int64)
        tokens = [len(self.ids[w]) // 4 for w in words]
        inside = np.frombuffer(b"".join([self.starts[w] for w in words]), np.int32)
        return inside + np.repeat(np.cumsum(lengths) - lengths, tokens).astype(np.int32)


def encode_texts(documents: DataFrame, tokenizer: Tokenizer, offsets: bool = False,
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of each row's whole text.

    Every match of ``pattern`` is encoded by itself. With ``offsets``, also
    starts: for each token, the character at which it begins. A NULL or empty
    text has no tokens. Special tokens in a text are ordinary text. Repeated
    rows give repeated results.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, split = _KnownWords(shared.value, offsets), regex.compile(pattern).findall
        for batch in text_slices(batches, most_bytes=1 << 20):
            texts = [split(t or "") for t in batch["text"].to_pylist()]
            known.learn(set().union(*texts))
            ids = [b"".join(map(known.ids.__getitem__, words)) for words in texts]
            out = [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            starts = [pa.array([known.starts_in(words) for words in texts], pa.list_(pa.int32()))] if offsets else []
            yield pa.RecordBatch.from_arrays(out + starts, ["doc_id", "n_tokens", "ids", "starts"][:len(out + starts)])

    columns = "doc_id long, n_tokens long, ids binary" + ", starts array<int>" * offsets
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, columns)


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id, n_tokens, ids and decoded: the bytes that each row's ids stand for."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(token_bytes(tokenizer))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(t) for t in shared.value])
        starts, joined = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(shared.value), np.uint8)
        for batch in text_slices(batches, "ids", most_bytes=2 << 20):
            rows = [x or b"" for x in batch["ids"].to_pylist()]
            ids = np.frombuffer(b"".join(rows), "<u4")
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])
            data = joined[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])]
            edges = ends[np.cumsum([0, *(len(x) // 4 for x in rows)])].astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(data)])
            yield batch.append_column("decoded", texts)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, decoded binary")
