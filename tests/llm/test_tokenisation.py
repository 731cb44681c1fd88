from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tellerline.llm import tokens
from tellerline.llm.bpe import (
    MergeTable,
    PairIndex,
    PairIndexEncoder,
    decode_documents,
    encode_documents,
)
from tellerline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tellerline.llm.tokens import TextEncoder, get_tokenizer_path
from tests.builders import table
from tests.llm.plain import library, encode_with_reference_tokeniser, pack_token_ids
from tests.llm.texts import documents, make_edge_case_rows, sort_null_safe

FRAGMENTS = [
    *(
        "a",
        "aa",
        "The",
        "é",
        "e\u0301",
        "\u0301",
        "Σ",
        "İ",
        "ß",
        "漢",
        "😀",
        "1",
        "42",
        "'s",
        "'ll",
        "'",
        ".",
        ",",
        "!?",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
    ),
    *("<|endoftext|>", "<|startoftext|>"),
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("kind", [TextEncoder, PairIndexEncoder])
def test_encoders_match_reference_tokenizer(kind, name):
    encoder = kind(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT, max_size=6))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            encode_with_reference_tokeniser(name, text) for text in texts
        ]

    assert_matches_reference()


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 100)
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    for text in (
        "one two",
        "one two three four five six seven eight",
        "eight two nine",
    ):
        assert encode_texts(encoder, [text]) == [
            encode_with_reference_tokeniser(BYTE_TOKENIZER, text)
        ]


def test_unrecognised_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert encode_texts(TextEncoder(path), ["one,\ntwo."]) == [
        tokenizer.encode("one,\ntwo.").ids
    ]


def test_uncached_chunk_ids_are_independent_of_adjacent_chunks():
    texts = [
        "a it' a 's",
        "a \n\nb \n c  d",
        "a <|endoftext|> <|end oftext|>",
        "a b\xa0 c\n d\n",
        "a 漢 é 😀! 1 2",
    ]
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    assert encode_texts(encoder, texts) == [
        encode_with_reference_tokeniser(BYTE_TOKENIZER, text) for text in texts
    ]


def test_encoder_matches_tokenizer_that_skips_unknown_bytes(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "partial.json"))
    texts = ["a ab xb", "b xa ab"]
    assert encode_texts(TextEncoder(path), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_merges_apply_in_rank_order_left_to_right_within_words():
    a, b, aa, ab, aab = range(5)
    merges = MergeTable([(a, a, aa), (a, b, ab), (aa, b, aab)])
    ids, offsets = PairIndex(
        np.array([a, a, a, b, a, a, b, a, b]), np.array([0, 4, 7, 8, 9]), merges
    ).merge_all()
    assert ids.tolist() == [aa, ab, aab, a, b] and offsets.tolist() == [0, 2, 3, 4, 5]
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(aa, b, aab), (a, a, aa)])


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name):
    path = get_tokenizer_path(name)
    rows = [*make_edge_case_rows(), (1, "It's OVER<|endoftext|> now")]
    encoded = [
        (doc_id, encode_with_reference_tokeniser(name, text)) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            pack_token_ids(ids),
            library(name).decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded
    ]
    decoded_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    assert sort_null_safe(decoded_df.collect()) == sort_null_safe(expected)
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )


def test_decoding_handles_nulls_unknown_ids_and_truncated_characters(spark):
    ids = [*encode_with_reference_tokeniser(BYTE_TOKENIZER, "hi 😀")[:-1], 999_999]
    encoded_df = table(
        spark, "doc_id long, token_ids binary", [(1, None), (2, pack_token_ids(ids))]
    )
    texts = [
        row.text
        for row in decode_documents(encoded_df, get_tokenizer_path(BYTE_TOKENIZER))
        .orderBy("doc_id")
        .collect()
    ]
    assert texts == ["", library(BYTE_TOKENIZER).decode(ids)]
