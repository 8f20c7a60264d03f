import hashlib
import json
import random
import struct
from collections import Counter
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df
from tripstar.llm import queries
from tripstar.llm.arrays import RaggedArray
from tripstar.llm.bpe import BytePairCodec, Decoder, Encoder
from tripstar.llm.merges import MergeTable

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = st.text(max_size=4) | st.sampled_from(
    [*" \n 'sdΣé́1!", "<|endoftext|>", "the"]
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def coders(request):
    tokenizer_json = Path(queries.get_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        Encoder(tokenizer_json),
        Decoder(tokenizer_json),
    )


def to_base_token_ids(words):
    word_bytes = RaggedArray.of_bytes(pa.array(words))
    return word_bytes.holding(word_bytes.values.astype(np.int64) - ord("a"))


@pytest.mark.parametrize("seed", range(10))
def test_encoding_and_pair_compatibility_match_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    pairs = []
    while len(pairs) < 14:
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) < 7:
            vocab[left + right] = len(vocab)
            pairs.append((left, right))
    merges = MergeTable(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        len(vocab),
    )
    reference = models.BPE(vocab, pairs)

    def expected_ids(word):
        return [token.id for token in reference.tokenize(word)]

    words = [
        "".join(letters)
        for size in range(1, 11)
        for letters in product("ab", repeat=size)
    ]
    words += ["a" * 999, "".join(rng.choices("ab", k=2000))]
    for encode in (merges.encode, merges.merge_exactly):
        assert encode(to_base_token_ids(words)).to_arrow().to_pylist() == [
            *map(expected_ids, words)
        ]

    reachable = [token for token in vocab if expected_ids(token) == [vocab[token]]]
    token_pairs = list(product(reachable, repeat=2))
    left_ids, right_ids = np.array(
        [(vocab[left], vocab[right]) for left, right in token_pairs]
    ).T
    compatible = merges.compatible(
        left_ids, right_ids, np.full(len(left_ids), len(pairs))
    )
    assert list(compatible) == [
        expected_ids(a + b) == [vocab[a], vocab[b]] for a, b in token_pairs
    ]


def test_falls_back_to_exact_merge_only_for_invalid_candidates(monkeypatch):
    # Token IDs: a=0, b=1, c=2, bc=3, ab=4. The "bc" merge takes priority over "ab".
    merges = MergeTable([(1, 2, 3), (0, 1, 4)], size=5)
    monkeypatch.setattr(merges, "merge_exactly", lambda words: words)
    encoded = merges.encode(to_base_token_ids(["abab", "abc", "bca"]))
    assert encoded.to_arrow().to_pylist() == [[4, 4], [0, 1, 2], [3, 0]]


def test_encoder_matches_reference_across_unicode_code_points(coders):
    reference, encoder, _ = coders
    code_points = [*range(0xD800), *range(0xF8F0, 0x10000), *range(0x10000, 0x20000, 7)]
    texts = [
        " ".join(f"a{c}1{c}\u0301" for c in map(chr, batch))
        for batch in batched(code_points, 50)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    actual = encoder(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), max_size=4))
def test_encoder_matches_reference_for_arbitrary_texts(coders, texts):
    reference, encoder, _ = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(49_400, 50_300)), max_size=4)
)
def test_decoder_matches_reference_for_arbitrary_ids(coders, sequences):
    reference, _, decoder = coders
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert decoder(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_handles_edge_case_rows(spark, name):
    path = queries.get_tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    docs = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    encoded_df = docs.select("text", codec.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(samples.make_edge_case_rows())
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name != "byte_bpe_50k.json" or decoded == (text or "")

    invalid_ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(NULL, -1, 999999)) AS lists(ids)"
    )
    assert to_row_multiset(invalid_ids_df, codec.decode("ids")) == {("",): 2}


def test_rejects_unsupported_pre_tokenizer_config():
    config = json.loads(
        Path(queries.get_tokenizer_path(TOKENIZER_FILES[1])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="splits before spaces"):
        Encoder(json.dumps(config))


def test_round_trip_query_digests_match_reference(spark, small_folder):
    reference = Tokenizer.from_file(queries.get_tokenizer_path(queries.BPE_FILE))
    expected = Counter()
    for doc_id, text in samples.read_rows(small_folder, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected[
            doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads)
        ] += 1
    assert to_row_multiset(queries.bpe_round_trip(spark, small_folder), "*") == expected
