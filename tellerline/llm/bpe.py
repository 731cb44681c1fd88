"""Byte-pair encoding (BPE) using an index of pair positions, and the corresponding decoding.

All words that a task has not seen before are stored in one linked list of symbols. The index maps the rank of each
mergeable pair to all of its positions. Active ranks are applied in ascending order, each at all its positions at once,
and only the pairs adjacent to a merge are reindexed. The `tokenizers` library is used only for normalisation and
pre-tokenisation, since those steps must follow its Unicode tables.
"""

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerline.llm import arrays
from tellerline.llm.corpus import select_id_and_text
from tellerline.llm.tokens import TOKEN_ID_DTYPE, EncodedBatch, TextEncoder, map_encoded

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODE_POINT_TO_BYTE = {
    **{byte: byte for byte in _PRINTABLE_BYTES},
    **dict(enumerate(_NON_PRINTABLE_BYTES, 0x100)),
}
# Each added token is represented by a single-character placeholder word, starting at this code point.
_FIRST_PLACEHOLDER_CODE_POINT = max(_CODE_POINT_TO_BYTE) + 1
_SENTINEL = -1
_DECODE_SLICE_BYTES = 1 << 20
_DECODED_SCHEMA = "doc_id long, token_ids binary, text string"


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each row with a byte-level BPE tokenizer, returning `doc_id` and `token_ids` (little-endian uint32).

    No special tokens are added, but any that appear literally in a text get their ids. Null or empty text produces no
    ids, and long text is not truncated. Identical pairs merge left to right. Rows with null or duplicate ids are kept.
    Other columns are ignored. Empty input produces empty output.
    """
    return map_encoded(
        select_id_and_text(docs),
        PairIndexEncoder(tokenizer_path),
        _to_record_batches,
        "doc_id long, token_ids binary",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and `token_ids` with the decoded `text`, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null or empty `token_ids` decode to an empty string,
    unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Rows are handled as in `encode_documents`.
    """
    token_ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"), col("token_ids").alias("token_ids")
    )
    return token_ids_df.mapInArrow(Decoder(tokenizer_path).with_texts, _DECODED_SCHEMA)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run `encode_documents` and `decode_documents` in one pass to show what a tokenizer round trip preserves."""
    encoder = PairIndexEncoder(tokenizer_path)
    decoder = Decoder(tokenizer_path)
    return map_encoded(
        select_id_and_text(docs),
        encoder,
        lambda slices: decoder.with_texts(_to_record_batches(slices)),
        _DECODED_SCHEMA,
    )


def _to_record_batches(slices: Iterator[EncodedBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in slices:
        yield pa.record_batch(
            {"doc_id": doc_ids, "token_ids": arrays.pack_binary(ids, offsets)}
        )


class Decoder:
    """Decodes packed token ids into text."""

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        is_byte_level = definition["decoder"] is not None
        if is_byte_level and definition["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only a byte-level decoder, or none, is supported")
        tokens_by_id = {
            token_id: (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
            for token, token_id in definition["model"]["vocab"].items()
        }
        tokens_by_id |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        # Unknown ids map to null; one trailing null covers all out-of-range ids.
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )
        self._separator = b"" if is_byte_level else b" "

    def with_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the input rows with a `text` column decoded from `token_ids`."""
        for batch in batches:
            sizes = pc.binary_length(batch["token_ids"]).fill_null(0).to_numpy()
            for start, end in arrays.split_by_size(sizes, _DECODE_SLICE_BYTES):
                yield batch[start:end].append_column(
                    "text", self._decode(batch["token_ids"][start:end])
                )

    def _decode(self, token_ids: pa.Array) -> pa.StringArray:
        ids, offsets = arrays.unpack_binary(token_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                arrays.lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        joined = pc.binary_join(arrays.to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class MergeTable:
    """BPE merges in rank order, each stored as a (left id, right id, merged id) triple."""

    def __init__(self, triples: list[tuple[int, int, int]]):
        self.triples = np.array(triples, np.int64).reshape(-1, 3)
        left_ids, right_ids, merged_ids = self.triples.T
        created_at_rank = np.full(self.triples.max(initial=0) + 1, _SENTINEL)
        np.maximum.at(created_at_rank, merged_ids, np.arange(len(merged_ids)))
        if (
            np.maximum(created_at_rank[left_ids], created_at_rank[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError("A merge uses a token that a later merge makes")
        order = np.argsort(pair_keys := left_ids << 32 | right_ids)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _SENTINEL)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair is not mergeable."""
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _SENTINEL
        )


class PairIndex:
    """Words stored as a doubly linked list of symbols, with an index of the positions of all mergeable pairs."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable):
        self._merges, self._offsets = merges, offsets
        # Links at word boundaries point to a trailing sentinel position that holds no symbol.
        self._symbols = np.append(symbols, _SENTINEL).astype(np.int32)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets - 1] = self._previous[offsets] = _SENTINEL
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no mergeable pair remains, and return the resulting ids and their per-word offsets."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._symbols != _SENTINEL)
        return self._symbols[remaining].astype(TOKEN_ID_DTYPE), np.searchsorted(
            remaining, self._offsets
        )

    def _merge(self, rank: int) -> None:
        left_id, right_id, merged_id = self._merges.triples[rank].tolist()
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        # Lazy deletion: entries invalidated by earlier merges are only dropped here.
        is_valid = (self._symbols[positions] == left_id) & (
            self._symbols[self._next[positions]] == right_id
        )
        positions = positions[is_valid & arrays.run_start_mask(positions)]
        if left_id == right_id:
            # In a run of identical symbols, merge every other pair, starting from the left.
            indices = np.arange(len(positions))
            overlaps = self._previous[positions] == np.roll(positions, 1)
            positions = positions[
                (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
            ]
        if len(positions):
            right_positions = self._next[positions]
            self._symbols[positions], self._symbols[right_positions] = (
                merged_id,
                _SENTINEL,
            )
            self._next[positions] = next_positions = self._next[right_positions]
            self._previous[next_positions] = positions
            self._enter(np.concatenate((self._previous[positions], positions)))

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _SENTINEL])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        bounds = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])


class PairIndexEncoder(TextEncoder):
    """A `TextEncoder` that applies the BPE merges itself, using a `PairIndex`."""

    def __init__(self, path: str):
        super().__init__(path)
        definition = json.loads(self._definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        unsupported = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in str(definition["pre_tokenizer"])
            or any(unsupported)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._stand_ins = {
            token["content"]: chr(code)
            for code, token in enumerate(added_tokens, _FIRST_PLACEHOLDER_CODE_POINT)
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._stand_ins, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({longest_first_pattern or '(?!)'})")
        # Lookup tables from code point to token id, for non-final and word-final characters.
        self._inner, self._final = (
            np.array(
                [
                    *(
                        vocab.get(chr(code) + suffix, _SENTINEL)
                        for code in range(_FIRST_PLACEHOLDER_CODE_POINT)
                    ),
                    *(t["id"] for t in added_tokens),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

    def encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each chunk."""
        normalizer = self._tokenizer.normalizer
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer is not None else str
        words, chunk_offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for part in self._added_token.split(chunk):
                placeholder = self._stand_ins.get(part)
                words += (
                    [placeholder]
                    if placeholder
                    else [word for word, _ in pre_tokenize(normalize(part))]
                )
            chunk_offsets.append(len(words))

        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        ids, id_offsets = PairIndex(symbols, offsets, self._merges).merge_all()
        return arrays.pack_binary(ids, id_offsets[chunk_offsets])
