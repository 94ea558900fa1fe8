"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

import json
import re
from collections.abc import Callable
from functools import lru_cache, partial
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from techtide.llm.batches import text_udf
from techtide.llm.documents import utf8
from techtide.llm.word_memo import MAX_TOKEN_ID, WordTokenCache

ID_BYTES = 4

_CHUNK_BYTES = 1 << 19

# Pre-tokenization pattern used by word-level BPE tokenizers. It discards whitespace.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters never combine with each other under Unicode normalisation.
_LETTERS = [chr(code_point) for code_point in range(0x500) if chr(code_point).isalpha()]
_PUNCTUATION = ".,;:!?"


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode_distinct(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class _Encoder:
    """Encodes texts as packed token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        return self._encode_whole(pa.array(texts, pa.string())).to_pylist()

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [_pack_ids(encode(text).ids) for text in texts.to_pylist()], pa.binary()
        )


class _WordEncoder(_Encoder):
    """Fast path that produces identical ids for tokenizers that encode each word independently.

    Normalisation and pre-tokenization cost far more than BPE merges, so they are precomputed per
    letter. Purely alphabetic words are then passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        normalized = {
            letter: tokenizer.normalizer.normalize_str(letter) for letter in _LETTERS
        }
        self._letters = "".join(
            letter for letter in _LETTERS if normalized[letter].isalpha()
        )
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(normalized[letter])[
                0
            ][0]
            for letter in self._letters
        }
        self._memo = WordTokenCache(self._encode_words)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is known to process words and letters independently."""
        match json.loads(tokenizer.to_str()):
            case {
                "normalizer": {
                    "normalizers": [
                        {"type": "NFC"},
                        {"pattern": {"Regex": r"\s+"}, "content": " "},
                        {"type": "Lowercase"},
                    ]
                },
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "added_tokens": added_tokens,
            }:
                bracketed = (
                    re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens
                )
                ids_in_range = max(tokenizer.get_vocab().values()) <= MAX_TOKEN_ID
                return pattern == _WORD_SPLIT and all(bracketed) and ids_in_range
        return False

    def encode(self, texts: list[str]) -> list[bytes]:
        return self._memo.encode([text.encode() for text in texts])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, self._letters)
        use_fast_path = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        letters = pc.if_else(
            use_fast_path, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        remainder = pc.if_else(use_fast_path, suffixes, words)
        parts = _encode_distinct(letters, self._encode_letters), _encode_distinct(
            remainder, self._encode_whole
        )
        return pc.binary_join_element_wise(*parts, b"")

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        pretokenized = (
            word.translate(self._spelling)
            for word in words.to_numpy(zero_copy_only=False)
        )
        tokenized = map(self._tokenizer.model.tokenize, pretokenized)
        return pa.array(
            [_pack_ids([token.id for token in tokens]) for tokens in tokenized],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> _Encoder:
    """Load an encoder from a ``tokenizers`` JSON file, cached per Python worker across tasks."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer)
        if _WordEncoder.suits(tokenizer)
        else _Encoder(tokenizer)
    )


def _encode_pieces(
    texts: list[bytes], *, tokenizer_file: str, end_id: int, max_length: int
) -> list[list[bytes]]:
    decoded = [text.decode(errors="replace") for text in texts]
    end_token = _pack_ids([end_id])
    piece_bytes = max_length * ID_BYTES
    encoded = (ids + end_token for ids in load_encoder(tokenizer_file).encode(decoded))
    return [
        [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
        for ids in encoded
    ]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``max_length``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its ``ids`` as little-endian uint32 values. A null or empty text yields only the
    end id. Every input row produces its own pieces, including duplicates and rows with a null id.
    Other columns are ignored; empty input produces empty output.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that must be readable by every executor.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1.")
    encode = partial(
        _encode_pieces,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        max_length=max_length,
    )
    pieces = text_udf(documents.sparkSession, encode, "array<binary>", _CHUNK_BYTES)(
        utf8()
    )
    return documents.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )
