"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Pieces never cross a word boundary, so each task concatenates only the uncached words of a batch
and finds all matching pieces in them with a suffix array.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelspark.llm.batches import ArrowTransform, offsets, with_arrow_columns
from panelspark.llm.lattice import Vocabulary, WordSegmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_UNDECODABLE_PATTERN = re.compile("[\udc80-\udcff]")
_WORD_CACHE_BYTES = 8 * 2**20


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a BPE or unigram model, defaulting to the one in the ``TOKENIZER_DIR`` directory.

    The model must be lossless, like those of current language models: it must use byte fallback,
    apply no normalization, and contain only learned pieces that do not cross word boundaries.
    """
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(path.read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    pieces = [
        entry.piece.replace(SPACE_MARK, " ") if entry.type == piece_types.NORMAL else ""
        for entry in model.pieces
    ]
    checks = {
        "is neither BPE nor unigram": trainer.model_type > TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has fixed pieces": any(
            e.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for e in model.pieces
        ),
        "has pieces across words": any(" " in piece.lstrip(" ") for piece in pieces),
        "has pieces of unknown characters": not set("".join(pieces)) | {" "}
        <= set(pieces),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"{path.name} {', '.join(errors)}")
    piece_to_id = {entry.piece: token_id for token_id, entry in enumerate(model.pieces)}
    return Vocabulary(
        pieces=pieces,
        scores=[entry.score for entry in model.pieces],
        byte_ids=[piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        unknown_id=trainer.unk_id,
        merges=trainer.model_type == TrainerSpec.BPE,
        leading_space=normalizer.add_dummy_prefix,
    )


class Encoder:
    """Encode batches of text, keeping a size-bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._prefix = " " * vocabulary.leading_space
        self._splitter = WordSegmenter(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and each text's offset into them."""
        contents = [
            (self._prefix + text.replace(SPACE_MARK, " ")).encode() if text else b""
            for text in texts.to_pylist()
        ]
        joined = b"".join(contents)
        text_starts = offsets(list(map(len, contents)))
        is_space = np.frombuffer(joined, np.uint8) == ord(" ")
        is_word_start = np.append(is_space, False) & ~np.append(False, is_space)
        is_word_start[text_starts] = True
        starts = np.flatnonzero(is_word_start)
        buffers = map(pa.py_buffer, (starts, joined))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
        return words, np.searchsorted(starts, text_starts)

    def _learn(self, unique_words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return each word's index in the cache."""
        if self._known_words.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known_words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(matches) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._splitter.split(new_words.to_pylist())]
        )
        return cache_indices

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        bounds = ids.offsets.to_numpy()[text_offsets]
        return pa.ListArray.from_arrays(bounds, ids.values, mask=texts.is_null())


class Decoder:
    """Decode batches of token ids with a vectorized lookup of their bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._prefix = " " * vocabulary.leading_space
        self._unknown = vocabulary.unknown_id
        token_bytes = [piece.encode() for piece in vocabulary.pieces]
        token_bytes[self._unknown] = UNKNOWN_TEXT.encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte])
        self._spellings = pa.array(token_bytes, pa.binary())

    def _text(self, raw_bytes: bytes) -> str:
        text = raw_bytes.decode(errors="surrogateescape").removeprefix(self._prefix)
        return _UNDECODABLE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)

    def __call__(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        bounds = offsets(rows.value_lengths().fill_null(0).to_numpy()).astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            bounds, self._spellings.take(ids), mask=rows.is_null()
        )
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [None if row is None else self._text(row) for row in joined], pa.string()
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text: null for null text, an empty array for empty text.

    Control strings such as ``<s>`` are treated as plain text. With ``verify``, the ids are decoded
    and ``round_trip`` indicates whether the result matches the input. It does unless the text
    contains ``▁``, which SentencePiece treats as a space. Rows are encoded independently, so
    there is no shuffle, duplicate rows get identical ids and empty input yields empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_transform() -> ArrowTransform:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encode = Encoder(local_vocab)
        decode = Decoder(local_vocab)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            return (
                [ids, pc.equal(decode(ids), texts).fill_null(True)] if verify else [ids]
            )

        return encode_batch

    schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_arrow_columns(
        docs, col(text_col).cast("string"), schema, make_transform
    )


def decode_ids(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text`` for each array of token ids, or null for a null array.

    Control ids produce no text. Unknown, null and out-of-range ids decode to ``⁇``, and invalid
    UTF-8 bytes decode to the replacement character.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_transform() -> ArrowTransform:
        decode = Decoder(Vocabulary(*broadcast_vocab.value))
        return lambda batch: [decode(batch)]

    return with_arrow_columns(rows, col(ids_col), "decoded_text string", make_transform)
