"""Batch tokenization with a cache that avoids re-encoding repeated words.

Token ids are serialized as one binary value per document, in little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tellerline.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")
# A batch of documents: document ids, flattened token ids, and per-document offsets into the token ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]

# Tokenizer pipelines for which `split_chunks` is known to split only at word boundaries. Each is listed as the types
# and patterns of its normalizer and pre-tokenizer steps.
_BYTE_LEVEL_PIPELINE = [("ByteLevel", True)]
_SPLITTABLE_PIPELINES = [
    _BYTE_LEVEL_PIPELINE,
    [
        ("NFC", None),
        ("Replace", r"\s+"),
        ("Lowercase", None),
        ("Split", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"),
        ("ByteLevel", False),
    ],
]
# Chunks that start with whitespace and end with a visible character keep their boundaries in any concatenation order.
_JOINABLE_PATTERN = r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"
_CACHE_BYTES = 32 << 20
# Scan block size, chosen so that the boolean masks fit in the CPU cache.
_SCAN_BYTES = 1 << 16
# The `tokenizers` library is fastest on inputs of about this size.
_CALL_BYTES = 1 << 10


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def split_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries and return the chunks with their per-text offsets.

    Texts are split before whitespace that follows a visible character, after a single line feed between visible
    characters, and between an ASCII letter and a period or comma.
    """
    data, offsets = arrays.unpack_binary(texts)
    chunk_starts = [
        offsets[start]
        + _find_chunk_starts(
            data[offsets[start] : offsets[end]], offsets[start:end] - offsets[start]
        )
        for start, end in arrays.split_by_size(np.diff(offsets), _SCAN_BYTES)
    ]
    boundaries = np.concatenate([*chunk_starts, offsets[-1:]])
    return arrays.pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_chunk_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    printable = (data > 0x20) & (data < 0x7F)
    letters = (data | 0x20) - np.uint8(ord("a")) < 26
    # No character from U+00C0 to U+07FF is whitespace.
    lead_bytes = (data >= 0xC3) & (data <= 0xDF)
    starts_visible = printable | lead_bytes
    ends_visible = printable | np.roll(lead_bytes, 1)
    line_feeds = data == 0x0A
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (line_feeds | (data == 0x20))[1:]
    is_boundary[2:-1] |= ends_visible[:-2] & line_feeds[1:-1] & starts_visible[2:]
    is_boundary[1:-1] |= letters[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary[:-1])


class TextEncoder:
    """Caching encoder that returns the same ids as `tokenizers`, without special tokens, truncation or padding.

    Encoded chunks are stored in a size-bounded cache, and only cache misses are passed to the library. Texts are
    encoded whole if the tokenizer's words could span chunk boundaries. The tokenizer file is read at construction.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._cuttable = _is_splittable(definition)
        self._token_bytes = _token_bytes(definition) if self._cuttable else None
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets. Null texts produce no tokens."""
        chunks, offsets = (
            split_chunks(texts) if self._cuttable else _as_single_chunks(texts)
        )
        encoded = chunks.dictionary_encode()
        ids, id_offsets = arrays.unpack_binary(
            self._look_up(encoded.dictionary).take(encoded.indices), TOKEN_ID_DTYPE
        )
        # Arrow would otherwise retain the memory allocated for the hash tables.
        pa.default_memory_pool().release_unused()
        return ids, id_offsets[offsets]

    def encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each chunk."""
        if self._token_bytes is None:
            return self._encode_apart(chunks)
        joinable = pc.match_substring_regex(chunks, _JOINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joined_idx = np.flatnonzero(joinable)
        separate_idx = np.flatnonzero(~joinable)
        packed = pa.concat_arrays(
            [
                self._encode_joined(chunks.take(joined_idx)),
                self._encode_apart(chunks.take(separate_idx)),
            ]
        )
        return packed.take(
            np.argsort(np.concatenate([joined_idx, separate_idx]), kind="stable")
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_apart(self, chunks: pa.StringArray) -> pa.BinaryArray:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = []
        chunk_indices = []
        for start, end in arrays.split_by_size(
            pc.binary_length(chunks).to_numpy(), _CALL_BYTES
        ):
            encoding = self._tokenizer.encode(
                words[start:end], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            chunk_indices += [start + word_id for word_id in encoding.word_ids]
        return arrays.pack_binary(
            np.array(ids, TOKEN_ID_DTYPE),
            np.searchsorted(chunk_indices, np.arange(len(words) + 1)),
        )

    def _encode_joined(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Encode the chunks as concatenated text, then recover their boundaries from the token byte lengths.

        The library is more than twice as fast on contiguous text without offset tracking.
        """
        data, offsets = arrays.unpack_binary(chunks)
        ids = []
        for start, end in arrays.split_by_size(np.diff(offsets), _CALL_BYTES):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, TOKEN_ID_DTYPE)
        return arrays.pack_binary(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _look_up(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        # Arrow rebuilds its hash table on every call, so build it on the smaller side: the batch's distinct chunks.
        batch_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        ids = pa.concat_arrays(
            [self._ids, self.encode_chunks(new_chunks.view(pa.string()))]
        )
        if self._chunks.nbytes + new_chunks.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        return ids.take(cache_indices)


def map_encoded(
    texts_df: DataFrame,
    encoder: TextEncoder,
    func: Callable[[Iterator[EncodedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply `func` to each partition of `texts_df`, as ordered, encoded batches of about `batch_bytes` of text."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache. The broadcast size scales with
    # the tokenizer file. Broadcasts do not ship code, so the encoder is cloudpickled along with its class.
    encoder_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = cloudpickle.loads(
                encoder_broadcast.value["pickled"]
            )
        rebatched = arrays.rebatch_by_text_size(batches, batch_bytes)
        return func(
            (batch["doc_id"], *encoder_broadcast.value["encoder"].encode(batch["text"]))
            for batch in rebatched
        )

    return texts_df.mapInArrow(process_partition, schema)


def append_eos_tokens(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to every document and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _as_single_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    return arrays.pack_binary(*arrays.unpack_binary(texts)), np.arange(len(texts) + 1)


def _steps(definition: dict) -> list[dict]:
    components = (
        (definition["normalizer"], "normalizers"),
        (definition["pre_tokenizer"], "pretokenizers"),
    )
    return [
        step
        for component, steps_key in components
        if component
        for step in component.get(steps_key, [component])
    ]


def _get_pipeline_signature(steps: list[dict]) -> list[tuple]:
    return [
        (step["type"], step.get("pattern", {}).get("Regex", step.get("use_regex")))
        for step in steps
    ]


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokenization is not guaranteed to be lossless."""
    model = definition["model"]
    subword_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        _get_pipeline_signature(_steps(definition)) != _BYTE_LEVEL_PIPELINE
        or model.get("type") != "BPE"
        or subword_affix
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    if not all(token["content"].isascii() for token in definition["added_tokens"]):
        return None
    tokens = [
        *model["vocab"].items(),
        *((token["content"], token["id"]) for token in definition["added_tokens"]),
    ]
    byte_lengths = np.zeros(max(token_id for _, token_id in tokens) + 1, np.int32)
    byte_lengths[[token_id for _, token_id in tokens]] = [
        len(token) for token, _ in tokens
    ]
    return byte_lengths


def _is_splittable(definition: dict) -> bool:
    steps = _steps(definition)
    added_tokens = definition["added_tokens"]
    return (
        _get_pipeline_signature(steps) in _SPLITTABLE_PIPELINES
        and not any(
            step.get("add_prefix_space") or step.get("content", " ") != " "
            for step in steps
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            delimiter in token["content"]
            for token in added_tokens
            for delimiter in " \n.,"
        )
    )
