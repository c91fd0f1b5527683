"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised in parallel across the
cluster. A chunk may start in the middle of a pre-token, so its first boundaries may be wrong. The
split pattern has no lookbehind, so once a chunk shares a boundary with the previous chunk, all its
later boundaries are correct. Chunks are merged at that boundary and the pre-tokens are then
encoded. For any chunk size, the token ids are identical to those from encoding the unchunked text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import RaggedArray, lengths_to_offsets
from tillstar.llm.expressions import TEXT_FINGERPRINT, let, regex_find_all, named_struct
from tillstar.llm.memo import TokenCache
from tillstar.llm.workers import Batches, prepare_workers, prepare_worker_input

# The pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteVocabulary:
    """A byte-level BPE vocabulary that maps tokens to merge ranks, which are also the token ids.

    ``pattern`` must cover any text with non-empty matches. It must not use lookbehind, and its
    lookahead must not extend past the next two matches.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = dict(ranks)
        self.splitter = regex.compile(pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its token ids.

        The lowest-ranked adjacent pair is merged, leftmost first, until no merge applies. A heap
        of candidate merges keeps this O(n log n), even for a multi-megabyte pre-token.
        """
        get_rank, size = self.ranks.get, len(pretoken)
        if (token_id := get_rank(pretoken)) is not None:
            return [token_id]
        # Linked list of tokens, indexed by start offset. An end of 0 marks a merged-away token.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None
            ):
                heappush(merge_heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : ends[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, ends[end]))
        return [get_rank(pretoken[start:end]) for start, end in enumerate(ends) if end]

    def encode_pieces(self, texts: Iterable[list[str]]) -> RaggedArray:
        """Return the token ids for each of one or more pre-tokenised texts."""
        pretokens = [pa.array(text, pa.string()) for text in texts]
        ids = self._memo.look_up(pa.concat_arrays(pretokens), self._merge_all)
        return RaggedArray(
            ids.values, ids.bounds[lengths_to_offsets(list(map(len, pretokens)))]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or has an unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = RaggedArray.of_bytes(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(offsets, np.flatnonzero(tokens.lengths == 0), "right") - 1
        ] = False
        decoded = (
            RaggedArray(tokens.values, tokens.bounds[offsets])
            .to_binary()
            .cast(pa.binary())
        )
        return pc.if_else(is_valid, decoded, None)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id. Unused ids and the final out-of-range sentinel are empty."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary()
        )

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache()

    def _merge_all(self, pretokens: pa.Array) -> RaggedArray:
        id_lists = list(map(self.merged, pretokens.to_numpy(zero_copy_only=False)))
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return RaggedArray(ids, lengths_to_offsets(list(map(len, id_lists))))


def find_chunk_boundaries(chunk: str, start: int, splitter: regex.Pattern) -> list[int]:
    """Return a chunk's pre-token boundaries, omitting the last two, which truncation may affect."""
    return list(accumulate(map(len, splitter.findall(chunk)[:-2]), initial=start))


def merge_chunk_boundaries(
    text: str, chunk_boundaries: Iterable[Sequence[int]], splitter: regex.Pattern
) -> list[int]:
    """Merge ordered per-chunk boundaries into the pre-token boundaries of the full text.

    If an overlap is too short for two chunks to share a boundary, e.g. inside a very long
    pre-token, the text is rescanned from the last confirmed boundary until they align.
    """
    merged = [0]
    for candidates in (*chunk_boundaries, [len(text)]):
        index_by_boundary = {boundary: i for i, boundary in enumerate(candidates)}
        while merged[-1] < candidates[-1] and merged[-1] not in index_by_boundary:
            merged.append(splitter.match(text, merged[-1]).end())
        if merged[-1] in index_by_boundary:
            merged += candidates[index_by_boundary[merged[-1]] + 1 :]
    return merged


def _pretokenize_chunks(
    texts: DataFrame, splitter: regex.Pattern, chunk_chars: int, overlap_chars: int
):
    """Return one row per chunk with its ``start``, ``core`` (no overlap) and ``boundaries``."""
    overlap_sql = f"left(get(cores, n + 1), {overlap_chars})"
    chunk_fields = {
        "start": f"n * {chunk_chars}",
        "core": "core",
        "overlap": overlap_sql,
    }
    chunks_sql = let(
        {"cores": regex_find_all("text", f"(?s).{{1,{chunk_chars}}}+")},
        f"transform(cores, (core, n) -> {named_struct(chunk_fields)})",
    )

    @F.arrow_udf("ARRAY<INT>")
    def find_boundaries(chunks: pa.Array, starts: pa.Array) -> pa.Array:
        pairs = zip(chunks.to_pylist(), starts.to_pylist(), strict=True)
        return pa.array(
            [find_chunk_boundaries(*pair, splitter) for pair in pairs],
            pa.list_(pa.int32()),
        )

    return (
        texts.selectExpr("doc_id", f"{TEXT_FINGERPRINT} AS fingerprint", "text")
        .selectExpr("doc_id", "fingerprint", f"inline({chunks_sql})")
        .repartition("doc_id", "fingerprint", "start")
        .withColumn(
            "boundaries", find_boundaries(F.concat_ws("", "core", "overlap"), "start")
        )
        .select("doc_id", "fingerprint", "start", "core", "boundaries")
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    audited: bool = False,
) -> DataFrame:
    """Encode each document, returning ``doc_id`` and ``token_ids`` without special tokens.

    Null or empty texts produce no tokens, and long texts are not truncated. ``doc_id`` may be null
    or non-unique. Duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored.

    Texts that fit in a single chunk are encoded in their input partition, without a shuffle.

    Set ``audited`` to verify a round trip without a second Python worker per task. This adds
    ``id_bytes`` (the ids as little-endian 32-bit integers) and ``decoded`` (the decoded ids).
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunk_chars must be positive and overlap_chars not negative")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    splitter = vocabulary.splitter

    def encode_batch(doc_ids: pa.Array, texts: Iterable[list[str]]) -> pa.RecordBatch:
        ids = broadcast_vocab.value.encode_pieces(texts)
        columns = {"doc_id": doc_ids, "token_ids": ids.to_lists()}
        if audited:
            columns["id_bytes"] = ids.to_uint32_bytes()
            columns["decoded"] = broadcast_vocab.value.decode(columns["token_ids"])
        return pa.record_batch(columns)

    def encode_single_chunks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield encode_batch(
                batch["doc_id"], map(splitter.findall, batch["text"].to_pylist())
            )

    def merge_and_encode_chunks(batches: Batches) -> Batches:
        rows = (
            (*(value.as_py() for value in row), boundaries.values.to_numpy().tolist())
            for batch in batches
            for *row, boundaries in zip(*batch.columns, strict=True)
        )
        for (doc_id, _), chunk_rows in groupby(rows, key=itemgetter(0, 1)):
            cores, chunk_boundaries = [], []
            # A duplicated input row contributes one copy of each chunk per occurrence.
            for _, duplicates in groupby(chunk_rows, key=itemgetter(2)):
                *_, core, boundaries = next(duplicates)
                n_copies = 1 + sum(1 for _ in duplicates)
                cores.append(core)
                chunk_boundaries.append(boundaries)
            text = "".join(cores)
            pretokens = [
                text[start:end]
                for start, end in pairwise(
                    merge_chunk_boundaries(text, chunk_boundaries, splitter)
                )
            ]
            encoded_row = encode_batch(pa.array([doc_id], pa.int64()), [pretokens])
            yield from (encoded_row for _ in range(n_copies))

    texts = prepare_worker_input(docs)
    schema = "doc_id BIGINT, token_ids ARRAY<INT>"
    if audited:
        schema += ", id_bytes BINARY, decoded BINARY"
    is_multi_chunk = (
        f"octet_length(text) > {chunk_chars} AND length(text) > {chunk_chars}"
    )
    long_texts = (
        _pretokenize_chunks(
            texts.filter(is_multi_chunk), splitter, chunk_chars, overlap_chars
        )
        .repartition("doc_id", "fingerprint")
        .sortWithinPartitions("doc_id", "fingerprint", "start")
        .mapInArrow(merge_and_encode_chunks, schema)
    )
    short_texts = texts.filter(f"NOT ({is_multi_chunk})").mapInArrow(
        encode_single_chunks, schema
    )
    return short_texts.union(long_texts)


def decode_documents(encoded_docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated token bytes of each row's ``token_ids``.

    The result is binary because a token may end in the middle of a character. It is empty for an
    empty list, and null for a null list or one containing a null or unknown id. Other columns pass
    through, but an existing ``decoded`` column is overwritten.
    """
    prepare_workers(encoded_docs.sparkSession)
    broadcast_vocab = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("BINARY")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    return encoded_docs.withColumn(
        "decoded", decode(F.col("token_ids").try_cast("ARRAY<INT>"))
    )
