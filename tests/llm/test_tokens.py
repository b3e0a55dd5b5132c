"""Test that word-by-word encoding produces the same token ids as tokenizing the whole text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.tokens import DocumentEncoder
from tests.llm.support import token_ids

# Fragments whose encoding depends on case, adjacent characters or Unicode normalization.
EDGE_CASE_FRAGMENTS = [
    *"aAjJsStT.,' \n\t\x1c\xa0\u030c\u0308\u212aİΣé1",
    "'ll",
    "'RE",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, end_id=1)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_whole_text_encoding(encoder, texts):
    ((_, ids, offsets),) = encoder.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        token_ids(text, 1) for text in texts
    ]
