"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Texts are split into chunks before spaces. Only distinct chunks missing from the task's cache are
pre-tokenized and passed to ``MergeTable``. No shuffle is required.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from tripstar.llm.arrays import RaggedArray, make_struct_array
from tripstar.llm.documents import sanitize_text
from tripstar.llm.merges import MergeTable
from tripstar.llm.pre_tokenizer import PreTokenizer, build_char_to_byte_map
from tripstar.llm.words import WordCache, split_before_spaces
from tripstar.llm.workers import apply_in_chunks

_PACKED_ID = np.dtype("<i4")
_UNSUPPORTED_MODEL_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_SPECIAL_SETTINGS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file, exposed as column expressions.

    Rows are processed independently, so duplicates, extra columns and empty DataFrames need no
    special handling.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._encoder = spark.sparkContext.broadcast(Encoder(tokenizer_json))
        self._decoder = spark.sparkContext.broadcast(Decoder(tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode text without adding tokens, truncating or padding. Null yields an empty array."""
        encoder = self._encoder
        return apply_in_chunks(
            lambda texts: encoder.value(texts), sanitize_text(text), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens. Nulls and unknown ids are skipped."""
        decoder = self._decoder
        id_lists = coalesce(ids, array().cast("array<int>"))
        return apply_in_chunks(lambda batch: decoder.value(batch), id_lists, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids``, their ``packed`` bytes and the ``decoded`` text.

        Packed ids are little-endian unsigned 32-bit integers. This uses one Python worker per
        task, whereas ``encode`` followed by ``decode`` uses two.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value(texts)
            packed = _pack_token_ids(RaggedArray.of_lists(ids))
            return make_struct_array(ids=ids, packed=packed, decoded=decoder.value(ids))

        return_type = "ids array<int>, packed binary, decoded string"
        return apply_in_chunks(encode_and_decode, sanitize_text(text), return_type)


class Encoder:
    """Encodes Arrow string arrays as lists of token ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        special_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_MODEL_SETTINGS))
            or any(
                any(map(token.get, _UNSUPPORTED_SPECIAL_SETTINGS))
                for token in special_tokens
            )
            or any(" " in token["content"] for token in special_tokens)
        ):
            raise ValueError(
                "only plain byte-level BPE with plain special tokens is supported"
            )
        self._pre_tokenize = PreTokenizer(config, Tokenizer.from_str(tokenizer_json))

        vocab = model["vocab"]
        char_to_byte = build_char_to_byte_map()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merge_rules, max(vocab.values()) + 1)
        self._inner_letters, self._final_letters = (
            np.array(
                [
                    vocab[char + suffix]
                    for char in sorted(char_to_byte, key=char_to_byte.get)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._specials = {token["content"]: token["id"] for token in special_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = f"({'|'.join(map(re.escape, longest_first))})"
        self._cache = WordCache(pa.binary())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        unique_chunks, chunk_indices = split_before_spaces(texts)
        packed = self._cache.results(unique_chunks, self._encode_chunks)
        id_bytes = RaggedArray.of_bytes(packed.take(chunk_indices.values))
        ids = id_bytes.values.view(_PACKED_ID)
        return RaggedArray(
            ids, id_bytes.bounds[chunk_indices.bounds] // ids.itemsize
        ).to_arrow()

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks as packed ids. The few with special tokens are split and re-encoded."""
        packed = self._encode_plain(chunks)
        has_special = pc.match_substring_regex(chunks, self._special_pattern)
        if not self._specials or not has_special.true_count:
            return packed
        special_chunks = chunks.filter(has_special).to_pylist()
        split_chunks = [
            re.split(self._special_pattern, chunk) for chunk in special_chunks
        ]
        plain_parts = list({part for parts in split_chunks for part in parts[::2]})
        ids_by_part = dict(
            zip(plain_parts, self._encode_plain(pa.array(plain_parts)).to_pylist())
        )
        ids_by_part |= {
            token: _PACKED_ID.type(token_id).tobytes()
            for token, token_id in self._specials.items()
        }
        reencoded = pa.array(
            [b"".join(map(ids_by_part.get, parts)) for parts in split_chunks]
        )
        return pc.replace_with_mask(packed, has_special, reencoded)

    def _encode_plain(self, texts: pa.Array) -> pa.Array:
        words = self._pre_tokenize(texts)
        word_bytes = RaggedArray.of_bytes(words.flatten())
        symbol_ids = self._inner_letters[word_bytes.values]
        word_ends = word_bytes.bounds[1:] - 1
        symbol_ids[word_ends] = self._final_letters[word_bytes.values[word_ends]]
        tokens = self._merges.encode(word_bytes.holding(symbol_ids))
        return _pack_token_ids(
            RaggedArray(tokens.values, tokens.bounds[words.offsets.to_numpy()])
        )


class Decoder:
    """Decodes Arrow lists of token ids. Joins tokens with spaces if no decoder is configured."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        if config["decoder"] is None:
            self._between = b" "
            id_to_bytes = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        elif config["decoder"]["type"] == "ByteLevel":
            self._between = b""
            char_to_byte = build_char_to_byte_map()
            plain_ids = id_to_token.keys() - special_tokens.keys()
            id_to_bytes = {
                token_id: bytes(map(char_to_byte.get, id_to_token[token_id]))
                for token_id in plain_ids
            }
        else:
            raise ValueError("only the byte-level decoder, or none, is supported")
        id_to_bytes |= special_tokens
        self._pieces = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
        )
        self._known = np.array(sorted(id_to_bytes))

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = RaggedArray.of_lists(
            pa.ListArray.from_arrays(id_lists.offsets, id_lists.values.fill_null(-1))
        )
        ids = ids.where(np.isin(ids.values, self._known))
        token_bytes = pa.ListArray.from_arrays(
            ids.bounds, self._pieces.take(ids.values)
        )
        joined = pc.binary_join(token_bytes, self._between).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _pack_token_ids(ids: RaggedArray) -> pa.Array:
    id_bytes = ids.values.astype(_PACKED_ID).view(np.uint8)
    return (
        RaggedArray(id_bytes, ids.bounds * _PACKED_ID.itemsize)
        .to_texts()
        .view(pa.binary())
    )
