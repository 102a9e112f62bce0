"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

A rank file lists the byte strings of a byte-level BPE vocabulary, best merges
first. sentencepiece merges characters, not bytes, so every byte is written as
one printable character, and a sentencepiece BPE model is serialised directly
from the vocabulary: each piece is scored by its negative rank, and the
normaliser changes nothing. Texts are split into pre-tokens by the vocabulary's
pattern; each is encoded by itself, and decoding inverts the byte mapping.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as proto

#: How the vocabulary splits text before merging; part of its definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pieces of text that a worker remembers.
REMEMBERED_PIECES = 600_000


def rank_file(folder: str | None = None) -> bytes:
    """The content of the rank file in ``folder`` (default: ``TOKENIZER_DIR`` on Spark's driver)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> list[bytes]:
    """Byte strings in the order of their ranks, which run from 0 without gaps."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


@lru_cache(1)
def byte_characters() -> dict[int, str]:
    """One character for each byte: letters from U+0100 on, none of which is white space or special."""
    return {b: chr(0x100 + b) for b in range(256)}


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of the vocabulary; piece ``rank + 1`` is the token of that rank."""
    chars = byte_characters()
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(map(chars.__getitem__, token)), score=-float(rank))
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one vocabulary.

    A space always begins a pre-token unless white space stands on both sides of it.
    Texts are therefore cut at their spaces, each distinct piece is split by the
    pattern and encoded once, and its ids are remembered. Other texts are split whole.
    """

    def __init__(self, tokens: list[bytes]):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.mapping = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.known: dict[str, bytes] = {}
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array(list(map(len, tokens)))
        self.begins = np.cumsum(self.lengths) - self.lengths

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(t) for t in texts]
        distinct = list({p for part in parts for p in part})
        mapped = [p.encode().decode("latin-1").translate(self.mapping) for p in distinct]
        pieces = self.model.encode(mapped, out_type=int, num_threads=1) if mapped else []
        flat = (np.fromiter(chain.from_iterable(pieces), "<u4") - np.uint32(1)).tobytes()
        ends = np.cumsum([4 * len(x) for x in pieces], dtype=int).tolist()
        ids = dict(zip(distinct, map(flat.__getitem__, map(slice, [0, *ends], ends))))
        return [b"".join(map(ids.__getitem__, part)) for part in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [t.split(" ") for t in texts]
        new = {piece for c in cut if None in map(self.known.get, c[1:]) for piece in c[1:] if piece not in self.known}
        odd = {piece for piece in new if not piece or piece[0].isspace()}
        if odd:
            new -= odd
            cut = [[t] if not odd.isdisjoint(c[1:]) else c for t, c in zip(texts, cut)]
        self.known.update(zip(new, self._encode_apart([" " + piece for piece in new])))
        heads = self._encode_apart([c[0] for c in cut])
        found = [head + b"".join(map(self.known.__getitem__, c[1:])) for head, c in zip(heads, cut)]
        if len(self.known) > REMEMBERED_PIECES:  # the oldest are the most frequent
            self.known = {k: v for k, v in islice(self.known.items(), REMEMBERED_PIECES // 2) if len(k) < 100}
        return found

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        found = np.frombuffer(ids, "<u4")
        lengths = self.lengths[found]
        ends = np.cumsum(lengths)
        source = np.repeat(self.begins[found] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.token_bytes[source].tobytes()


def encode_documents(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text and decode it again: id, ids (binary), decoded (binary).

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and gives empty ids. Every row gives one row, repeated ones too; other
    columns are ignored. The rank file's content (about a megabyte, whatever the
    size of the corpus) travels with the tasks.
    """
    source = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(parse_ranks(ranks))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                    ["id", "ids", "decoded"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)
