"""Brute-force reference implementations of the operators and assertion helpers for the tests."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tellerline.llm.queries import BYTE_TOKENIZER
from tellerline.llm.tokens import get_tokenizer_path
from tests.llm.texts import sort_null_safe, split_words


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the ID, word count, removed word count and retained words for each row."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            []
            if doc_id is None
            else [
                start
                for start, ngram in enumerate_ngrams(words)
                if first_doc_ids[ngram] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return sort_null_safe(results)


def reference_suffix_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the ID, retained bytes, byte count, removed byte count and removed spans for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                retained,
                len(text),
                sum(mask),
                [match.span() for match in re.finditer(b"\x01+", mask)],
            )
        )
    return sort_null_safe(results)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (left ^ right).bit_count() <= radius and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_components(rows: list[tuple]) -> list[tuple]:
    """Return the ID, unsigned fingerprint and minimum ID in the connected component for each row."""
    fingerprinted = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components({value for _, value in fingerprinted}, 2)
    ids_by_component = defaultdict(set)
    for doc_id, value in fingerprinted:
        ids_by_component[components[value]] |= {doc_id} - {None}
    return [
        (doc_id, value, min(ids_by_component[components[value]], default=None))
        for doc_id, value in fingerprinted
    ]


def tokenise(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def reference_trigram_scores(
    rows: list[tuple], training_mask: list[bool], weights: np.ndarray
) -> list[tuple]:
    """Return the expected output rows of `score_documents` for the given mixture weights."""

    def extract_ngrams(text):
        padded = ["start", "start", *tokenise(text)]
        return [
            [tuple(padded[i - size : i + 1]) for size in range(3)]
            for i in range(2, len(padded))
        ]

    train_ngrams = [
        ngram
        for (_, text), is_train in zip(rows, training_mask)
        if is_train
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    results = []
    for (doc_id, text), is_train in zip(rows, training_mask):
        n_known = base_score = score = 0
        for ngrams in extract_ngrams(text):
            bucket, estimates = 0, [1 / vocab_size]
            for ngram in ngrams:
                context_count = context_counts[ngram[:-1]]
                bucket = (
                    64 * (len(ngram) - 1) + context_count.bit_length()
                    if context_count
                    else bucket
                )
                estimates.append(
                    ngram_counts[ngram] / context_count
                    if context_count
                    else estimates[-1]
                )
            n_known += ngram_counts[ngrams[0]] > 0
            base_score += math.log10(
                (ngram_counts[ngrams[0]] + 0.1) / (train_tokens + 0.1 * vocab_size)
            )
            score += math.log10(weights[bucket] @ estimates)
        results.append(
            (
                doc_id,
                not is_train,
                len(tokenise(text)),
                n_known,
                train_tokens,
                base_score,
                score,
            )
        )
    return results


def reference_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


IDENTIFIER_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_identifier_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in IDENTIFIER_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference_tokeniser(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*encode_with_reference_tokeniser(BYTE_TOKENIZER, text), 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    pack_token_ids(ids[start:end]),
                )
            )
    return chunks


def assert_contiguous_packing(packed_rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *starts, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == starts and end <= capacity
    return len(sequences)


def compute_recall(results: list, vectors: np.ndarray, neighbours: int) -> float:
    """Validate ranks and scores, then return recall against exact search. A vector's ID is its row index."""
    vectors = vectors.astype(float)
    results_by_query = defaultdict(list)
    hits = 0
    for row in sorted(results, key=lambda row: row.rank):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in results_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, neighbours + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            scores[[row.vec_id for row in rows]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores)[:neighbours])
        )
    return hits / len(results)
