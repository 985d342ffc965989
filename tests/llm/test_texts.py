import re
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm.arrays import bounded_slices
from retailmart.llm.texts import SPLIT_AT_PUNCTUATION, SPLIT_AT_SPACE, TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, lower_ascii

TOKEN_PATTERNS = {
    SPLIT_AT_SPACE: r"[^\x20\x09-\x0D]+",
    SPLIT_AT_PUNCTUATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aA \0é"), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(TOKEN_PATTERNS)))
def test_tokens_match_regex_and_hash_consistently_without_collisions(texts, split_rule):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], split_rule
    )
    expected = [
        re.findall(TOKEN_PATTERNS[split_rule], lower_ascii(text)) for text in texts
    ]
    tokens = tokenized.strings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == [len(text_tokens) for text_tokens in expected]
    assert tokens == [token for text_tokens in expected for token in text_tokens]
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_long_token_hashes_depend_on_every_chunk():
    variants = [*map("".join, product(["a" * 8, "b" * 8, "c" * 8], repeat=3)), "a" * 25]
    assert len(set(TokenizedTexts(pa.array(variants), SPLIT_AT_SPACE).hashes())) == len(
        variants
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    assert list(bounded_slices(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
