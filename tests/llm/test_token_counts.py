from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df
from tripstar.llm import queries
from tripstar.llm.token_counts import UnigramCounter

BYTE_TOKENS = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


def build_reference_model(scores, byte_fallback):
    return models.Unigram(
        [("<unk>", 0.0), *BYTE_TOKENS, *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def library_count():
    """Return a reference token counter that runs `tokenizers` on a whole text with the same pieces and scores."""
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    normal_piece_ids = range(3 + len(BYTE_TOKENS), processor.get_piece_size())
    model = build_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.from_regex(" {0,2}[abé]{1,3}| ", fullmatch=True), st.integers(-3, -1)
    ),
    st.lists(st.text("aabbé ß", max_size=20), max_size=5),
    st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    scores = {" ": -2} | scores
    model = build_reference_model(
        {piece: float(score) for piece, score in scores.items()}, byte_fallback
    )
    counts = UnigramCounter(scores, byte_fallback)(pa.array(texts, pa.string()))
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    counter = UnigramCounter(
        {" ": -1, "a": -1, "b": -1, "cd": -1, "abc": -2, "c": -9, "d": -1}
    )
    assert counter(pa.array(["abcd"])).to_pylist() == [3]


def test_handles_edge_case_rows(spark, library_count):
    # Strip the literal "<0x41>", which the reference tokenizer would treat as a byte token.
    rows = [
        (doc_id, text and text.replace("<0x41>", ""))
        for doc_id, text in samples.make_edge_case_rows()
    ]
    docs_df = samples.with_conflicting_columns(create_documents_df(spark, rows))
    counter = UnigramCounter.from_sentencepiece(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    expected = Counter((doc_id, library_count(text)) for doc_id, text in rows)
    assert to_row_multiset(docs_df, "doc_id", counter.count("text")) == expected


def test_query_matches_reference_token_counts(spark, small_folder, library_count):
    rows = samples.read_rows(small_folder, "documents", "doc_id", "text")
    expected = Counter((doc_id, library_count(text)) for doc_id, text in rows)
    assert (
        to_row_multiset(queries.unigram_token_counts(spark, small_folder), "*")
        == expected
    )
