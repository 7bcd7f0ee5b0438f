import os
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeworks.llm import bpe
from hazeworks.llm.perfect_hash import PerfectHash
from hazeworks.llm.queries import MULTILINGUAL_RANKS_FILE
from tests.llm import corpus
from tests.support import sorted_tuples


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(
        spark, f"{os.environ['TOKENIZER_DIR']}/{MULTILINGUAL_RANKS_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    config = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **config).encode_ordinary


@settings(deadline=None)
@given(st.sets(st.binary(max_size=4), min_size=1), st.sets(st.binary(max_size=4)))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, other_keys):
    table = PerfectHash(list(keys))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    assert (table.slots(pa.array(other_keys - keys, pa.binary())) == -1).all()


@settings(deadline=None)
@given(
    st.lists(
        st.text("aeinst'é中😀1 \t\n\x1c\x85\xa0!")
        | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_assigned_characters(
    tokenizer, expected_ids
):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    text = "".join(f"{character}'s" for character in assigned)
    assert tokenizer.encode([text]).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    texts = [text and text[:60_000] for text in corpus.EDGE_CASE_TEXTS] + [
        "<|endoftext|>",
        "a b  c\n",
    ] * 2
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    encoded_df = bpe.with_token_ids(corpus.with_conflicting_columns(docs_df), tokenizer)
    result_df = bpe.with_decoded_bytes(encoded_df, tokenizer)
    assert sorted_tuples(result_df, "doc_id", "token_ids", "n_tokens", "decoded") == [
        (doc_id, ids := expected_ids(text or ""), len(ids), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    corpus.assert_conflicting_columns_preserved(docs_df, result_df)


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array([[], None, [0, None], [-1], [10**6]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [b"", None, None, None, None]
