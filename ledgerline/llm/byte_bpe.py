"""Byte-level BPE encoding and decoding of documents of any length.

A long text is cut into overlapping chunks whose pre-tokens are found in parallel. A chunk that
starts in the middle of a pre-token soon falls into step with the chunk before it: from the first
boundary that both see, all later ones agree. There the text is cut for good, and the pieces are
encoded in parallel and put together. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.memory import release_memory
from ledgerline.llm.tables import written

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 2_000
# Text that is encoded before its tokens leave the Python process.
SLICE_BYTES = 1 << 20


class ByteBpe:
    """A vocabulary of byte strings by rank, ready to travel to the executors."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def load(cls, folder: str | None = None, name: str = RANKS) -> ByteBpe:
        """Read a rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls(file.read())

    def __reduce__(self):
        return _one_per_process, (self.ranks, self.pattern)

    @functools.cached_property
    def tokens(self) -> dict[bytes, int]:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines()) if a}

    @functools.cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.tokens, special_tokens={})

    @functools.cached_property
    def bytes_of(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.tokens.items()}

    def join(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _one_per_process(ranks: bytes, pattern: str) -> ByteBpe:
    """Tasks that run in one Python process share a vocabulary instead of building it again."""
    return ByteBpe(ranks, pattern)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))


def encode(text: Column, bpe: ByteBpe) -> Column:
    """Token ids of a text that is short enough to be encoded at once; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        # One text at a time becomes Python integers, which take nine times the memory.
        found = [np.array(bpe.encoding.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
        return _lists(found)

    return ids(text)


def decode(tokens: Column, bpe: ByteBpe) -> Column:
    """The bytes that token ids stand for, as binary; null counts as no tokens."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([bpe.join(x.values.to_pylist() if x.is_valid else ()) for x in lists], pa.binary())

    return joined(tokens)


def _round_trip(batches: Iterator[pa.RecordBatch], bpe: ByteBpe) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, tokens, decoded), about SLICE_BYTES of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for first, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            ids, decoded = [], []
            for text in batch.column(1).slice(first, end - first):
                found = bpe.encoding.encode_ordinary(text.as_py() or "")
                ids.append(np.array(found, np.int32))
                decoded.append(bpe.join(found))
            columns = [batch.column(0).slice(first, end - first), _lists(ids), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "tokens", "decoded"])
    release_memory()


def _boundaries(pattern: str) -> Column:
    """Pre-token boundaries of a chunk within the stretch that it shares with its neighbours."""

    @F.arrow_udf("array<int>")
    def found(chunks: pa.Array, starts: pa.Array) -> pa.Array:
        split, out = regex.compile(pattern), []
        for chunk, start in zip(chunks.to_pylist(), starts.to_pylist(), strict=True):
            at = [m.start() for m in split.finditer(chunk)]
            # The end of the chunk may have cut the last two pre-tokens short.
            out.append([start + a for a in at[:-2] if a < OVERLAP_CHARS or a >= CHUNK_CHARS])
        return pa.array(out, pa.list_(pa.int32()))

    return found


def _encode_long(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """(id, text) to (id, tokens) for long texts, chunk by chunk."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(CHUNK_CHARS))
    chunk = lambda start: F.struct(start.alias("start"), F.substr("text", start + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("chunk"))
    # Only the chunks move, each to a task of its own, not the text they come from.
    chunks = docs.select("id", F.inline(F.transform(starts, chunk))).repartition("id", "start")
    bounds = chunks.select("id", "start", _boundaries(bpe.pattern)(F.col("chunk"), F.col("start")).alias("bounds"))
    both = F.array_intersect("bounds", F.lag("bounds").over(Window.partitionBy("id").orderBy("start")))
    # Where two chunks never fall into step, within a very long word, the text is not cut.
    cuts = bounds.select("id", F.array_min(both).alias("cut")).groupBy("id").agg(F.array_sort(F.collect_set("cut")).alias("cuts"))
    ends = F.concat("cuts", F.array(F.length("text")))
    piece = lambda end, place: F.substr("text", F.element_at("begins", place + 1) + 1, end - F.element_at("begins", place + 1))
    pieces = docs.join(cuts, "id").withColumn("begins", F.concat(F.array(F.lit(0)), "cuts")).select(
        "id", F.posexplode(F.transform(ends, piece)).alias("place", "piece")
    )
    tokens = pieces.repartition("id", "place").select("id", "place", encode(F.col("piece"), bpe).alias("tokens"))
    listed = F.array_sort(F.collect_list(F.struct("place", "tokens")))
    return tokens.groupBy("id").agg(F.flatten(F.transform(listed, lambda x: x["tokens"])).alias("tokens"))


def encode_documents(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document's whole text, and the bytes that the ids decode to.

    Returns one row ``(id, tokens, decoded)`` per input row.

    Null and empty texts have no tokens. Long texts with the same id must be copies of each other;
    each of their rows gets the tokens. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK_CHARS
    long = written(texts.where(is_long), "long-texts")
    encoded = long.select("id").join(_encode_long(long.dropDuplicates(["id"]), bpe), "id")
    encoded = encoded.select("id", "tokens", decode(F.col("tokens"), bpe))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, tokens array<int>, decoded binary"
    short = texts.where(~is_long).mapInArrow(functools.partial(_round_trip, bpe=bpe), schema)
    return short.union(encoded).withColumnRenamed("id", id_col)
