"""Encode and decode a corpus with a byte-level BPE vocabulary, using the streaming classes in ``transducers``.

The vocabulary is a ``tokenizers`` JSON file, and the ids match that library's output without added special
tokens, truncation or padding. Token ids are packed into binary values as little-endian unsigned 32-bit integers.
No operator in this module triggers a shuffle.
"""

import functools
import json
import re
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from tokenizers import Regex, normalizers

from sunledger.llm.arrays import to_binary_array, flatten_binary_array
from sunledger.llm.piece_cache import CACHED_SLICE_BYTES, WorkerSingleton, PieceCache
from sunledger.llm.texts import Words, text_slices, sanitize_text
from sunledger.llm.transducers import MergeList, StreamDecoder, StreamEncoder

# Byte-level pre-tokenizer regex over letters (L), numbers (N) and whitespace (S). Merges never cross its matches.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that a vocabulary file represents as themselves. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_DECODE_BATCH_SIZE = 2**16


@functools.cache
def _build_pretokenizer_pattern() -> str:
    """Build the pre-tokenizer regex with explicit character ranges that match the Unicode version of ``tokenizers``."""
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))

    def expand_class(char_class: str) -> str:
        char_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        planes = (
            all_chars[start : start + 2**16]
            for start in range(0, len(all_chars), 2**16)
        )
        code_points = np.frombuffer(
            "".join(map(char_filter.normalize_str, planes)).encode("utf-32-le"), "<u4"
        )
        spans = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{span[0]:08x}-\U{span[-1]:08x}" for span in spans)

    return _PRETOKENIZER_TEMPLATE.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be byte-level BPE without normalizer, prefix space or affixes"
        )


class ByteLevelCodec:
    """Byte-level BPE encoder and decoder that operates on Arrow arrays inside a task."""

    def __init__(self, definition: str, run_pattern: str) -> None:
        config = json.loads(definition)
        non_printable = (value for value in range(256) if value not in _PRINTABLE_BYTES)
        unicode_to_byte = dict(enumerate(non_printable, 256))

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        vocabulary = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = MergeList(
            vocabulary, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        self._runs = re.compile(run_pattern)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._cache = PieceCache(
            lambda pieces: pa.array(
                list(map(self._encode_piece, pieces)), pa.list_(pa.int32())
            )
        )

        self._starts_piece = np.ones(256, bool)
        self._starts_piece[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        by_id = {token_id: token_bytes for token_bytes, token_id in vocabulary.items()}
        by_id |= {token_id: token.encode() for token, token_id in self._added.items()}
        self._spellings = pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)],
            pa.large_binary(),
        )

    def _encode_piece(self, piece: str) -> list[int]:
        ids, encoder = [], StreamEncoder(self.merges)
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for match in self._runs.finditer(part):
                ids += encoder.feed(match[0].encode())
                ids += encoder.flush()
        return ids

    def _pieces(self, texts: pa.Array) -> Words:
        """Split before each space that precedes a word. A pre-token starts there, so pieces encode independently."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & self._starts_piece[
            data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = to_binary_array(data, boundaries).dictionary_encode()
        return Words(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._cache.encode(self._pieces(texts))
        return to_binary_array(ids.astype("<u4"), offsets)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed, offsets = flatten_binary_array(token_ids)
        if (offsets % 4).any():
            raise ValueError("token ids must take four bytes each")
        data, token_offsets = flatten_binary_array(
            self._spellings.take(
                np.minimum(packed.view("<u4"), len(self._spellings) - 1)
            )
        )
        decoder, texts = StreamDecoder(), []
        for row in np.split(data, token_offsets[offsets[1:-1] // 4]):
            chunks = (
                row[start : start + _DECODE_BATCH_SIZE]
                for start in range(0, len(row), _DECODE_BATCH_SIZE)
            )
            texts.append(
                "".join(decoder.feed(chunk.tobytes()) for chunk in chunks)
                + decoder.flush()
            )
        return pa.array(texts, pa.string())


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text("utf-8")
    _validate_byte_level_bpe(json.loads(definition))
    return definition


def load_codec(tokenizer_file: str) -> ByteLevelCodec:
    """Load a codec from a tokenizer file for use outside Spark."""
    return ByteLevelCodec(
        _load_tokenizer_definition(tokenizer_file), _build_pretokenizer_pattern()
    )


def _apply_codec(
    df: DataFrame,
    tokenizer_file: str,
    func: Callable[[ByteLevelCodec, pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the ``source`` column and return ``doc_id`` with the resulting columns."""
    codec_factory = functools.partial(
        ByteLevelCodec, run_pattern=_build_pretokenizer_pattern()
    )
    codec = WorkerSingleton(
        df.sparkSession, _load_tokenizer_definition(tokenizer_file), codec_factory
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "source", CACHED_SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **func(codec.get(), batch["source"])}
            )

    return df.selectExpr("bigint(doc_id) AS doc_id", "source").mapInArrow(
        process_batches, f"doc_id bigint, {schema}"
    )


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize the full text of each row and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    With ``decode_again``, the same pass also decodes the ids into a ``decoded`` column. Null or empty texts
    produce no tokens. Texts and words may be any length, document ids may be null or duplicated, other columns
    are ignored, and empty input produces empty output.
    """

    def encode_batch(codec: ByteLevelCodec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            if decode_again
            else {"token_ids": ids}
        )

    schema = "token_ids binary, decoded string" if decode_again else "token_ids binary"
    encoded_df = _apply_codec(
        docs.select("doc_id", sanitize_text().alias("source")),
        tokenizer_file,
        encode_batch,
        schema,
    )
    return encoded_df.withColumn("n_tokens", expr("length(token_ids) DIV 4"))


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null ids decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids_df = encoded_df.select(
        "doc_id", coalesce("token_ids", lit(b"")).alias("source")
    )
    return _apply_codec(
        ids_df,
        tokenizer_file,
        lambda codec, source: {"text": codec.decode(source)},
        "text string",
    )
