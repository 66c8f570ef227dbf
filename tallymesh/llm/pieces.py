"""Batch encoding and decoding of text with a SentencePiece BPE model.

The ``sentencepiece`` library is only used to load the model and is not required on executors. Texts
are split into words, and the distinct words in each chunk are merged together by ``merge_rounds``.
The resulting token ids match the library's.
"""

import os
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallymesh.llm.arrays import (
    to_list_array,
    sequence_lengths,
    lengths_to_offsets,
    slices,
    concat_ranges,
)
from tallymesh.llm.merge_rounds import MergeTable, merge_words
from tallymesh.llm.texts import map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000

_ENCODE_CHUNK_BYTES = 2 << 20
_DECODE_CHUNK_IDS = 1 << 19

# Python escapes invalid bytes as these surrogates; map each to U+FFFD to match SentencePiece.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)

# Detects unsupported models: another algorithm or normalizer would encode this text differently.
_VALIDATION_TEXT = "  Unbelievably  Ａﬁne,\tinternationalisation é \U0001f9ff 12345 \n"


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece vocabulary.

    A *symbol* is either a piece id or, for an out-of-vocabulary (OOV) character, the vocabulary
    size plus its code point.

    Attributes:
        surfaces: The bytes that each id decodes to.
        characters: Code points of single-character pieces (row 0) and their ids (row 1).
        byte_ids: Byte fallback id for each byte value, used to encode OOV characters.
        opens_word: Whether each piece starts with the space marker.
    """

    surfaces: pa.Array
    characters: np.ndarray
    byte_ids: np.ndarray
    opens_word: np.ndarray
    merges: MergeTable

    def _distinct_words(
        self, texts: list[bytes]
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return dictionary-encoded words, with leading spaces, and each text's word offset."""
        marker = _SPACE_MARK.encode()
        prefixed = [
            b" " + text.replace(marker, b" ") if text else b"" for text in texts
        ]
        data = b"".join(prefixed)
        text_offsets = lengths_to_offsets(sequence_lengths(prefixed))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return words.dictionary_encode(), np.searchsorted(bounds, text_offsets)

    def _symbols(self, words: pa.Array) -> np.ndarray:
        symbol_lookup = np.arange(_CODE_POINTS, dtype=np.int32) + len(self.surfaces)
        symbol_lookup[self.characters[0]] = self.characters[1]
        text = pc.binary_join(to_list_array(words.cast(pa.string()), [len(words)]), "")[
            0
        ].as_py()
        return symbol_lookup[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def _spell_out(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, using byte fallback for OOV symbols, and the id count per symbol."""
        is_oov = symbols >= len(self.surfaces)
        code_points = (symbols[is_oov] - len(self.surfaces)).astype("<u4")
        counts = np.ones(len(symbols), np.int64)
        counts[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, counts)
        ids[np.repeat(is_oov, counts)] = self.byte_ids[utf8_bytes]
        return ids, counts

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be valid UTF-8."""
        words, first_words = self._distinct_words(texts)
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        symbols, lengths = merge_words(
            self._symbols(words.dictionary), lengths, self.merges
        )
        ids, counts = self._spell_out(symbols)
        offsets = lengths_to_offsets(counts)[lengths_to_offsets(lengths)]
        word_indices = words.indices.to_numpy()
        sizes = np.diff(offsets)[word_indices]
        tokens_per_text = np.diff(lengths_to_offsets(sizes)[first_words])
        return to_list_array(
            ids[concat_ranges(offsets[word_indices], sizes)], tokens_per_text
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        sizes = pc.binary_length(self.surfaces).to_numpy()[ids]
        data = memoryview(self.surfaces.take(ids).buffers()[2] or b"")
        offsets = lengths_to_offsets(sizes)
        # Control tokens produce no text, but they still terminate a byte sequence.
        controls = np.flatnonzero(sizes == 0)
        visible = np.append(np.flatnonzero(sizes), len(ids))
        starts = visible[np.searchsorted(visible, list_offsets[:-1])]
        texts = []
        for start, end in zip(starts, list_offsets[1:], strict=True):
            if start >= end:
                texts.append("")
                continue
            splits = controls[slice(*np.searchsorted(controls, [start, end]))]
            bounds = [
                offsets[start] + self.opens_word[ids[start]],
                *offsets[splits],
                offsets[end],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[part]) for part in map(slice, bounds, bounds[1:])
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _build_merge_table(vocab: dict[str, int], scores: list[float]) -> MergeTable:
    """Build a rule for each symbol pair that concatenates to a piece; higher scores merge first."""
    score_ranks = {
        score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
    }
    symbols = {
        char: len(scores) + ord(char) for piece in vocab for char in piece
    } | vocab
    return MergeTable.of(
        [
            (
                symbols[piece[:i]],
                symbols[piece[i:]],
                score_ranks[scores[piece_id]],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for i in range(1, len(piece))
            if piece[:i] in symbols and piece[i:] in symbols
        ]
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Raises:
        ValueError: If the model is unsupported. It must use BPE with byte fallback, normalize only
            by escaping spaces and adding a leading space, and have no pieces that span words.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    all_ids = list(range(processor.get_piece_size()))
    pieces = [
        piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
    ]
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_ids = [
        i for i in all_ids if processor.is_control(i) or processor.is_unknown(i)
    ]
    special = {i: processor.decode([i]).encode() for i in special_ids}
    special |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    vocab = {piece: i for i, piece in enumerate(pieces) if i not in special}
    model = PieceModel(
        surfaces=pa.array(
            [special.get(i, piece.encode()) for i, piece in enumerate(pieces)]
        ),
        characters=np.array(
            [(ord(piece), i) for piece, i in vocab.items() if len(piece) == 1]
        ).T,
        byte_ids=np.array(byte_ids, np.int32),
        opens_word=np.array([piece.startswith(" ") for piece in pieces]),
        merges=_build_merge_table(vocab, processor.get_score(all_ids)),
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
    if spans_words or model.encode([_VALIDATION_TEXT.encode()]).to_pylist() != [
        processor.encode(_VALIDATION_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and unchanged text"
        )
    return model


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without BOS or EOS tokens.

    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Null or empty text produces no ids, and invalid UTF-8 bytes are treated as U+FFFD. An existing
    ``ids`` column is overwritten; all other columns pass through unchanged.
    """
    ids = map_texts(
        make_valid_utf8("text"), model.encode, "array<int>", _ENCODE_CHUNK_BYTES
    )
    return docs.withColumn("ids", ids)


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null or empty list decodes to an empty string, null ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An id outside the vocabulary fails the job. An existing ``decoded`` column is
    overwritten; all other columns pass through.
    """

    # Use an iterator UDF: Spark would fuse a scalar UDF with an upstream encoder and encode twice.
    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slices(
                id_lists.value_lengths().fill_null(0).to_numpy() + 1, _DECODE_CHUNK_IDS
            ):
                yield model.decode(_drop_null_ids(id_lists[chunk]))

    return rows.withColumn("decoded", decode_ids("ids"))


def _drop_null_ids(id_lists: pa.ListArray) -> pa.ListArray:
    ids = id_lists.flatten()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    valid_offsets = lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))
    return to_list_array(
        ids.drop_null(), np.diff(valid_offsets[lengths_to_offsets(lengths)])
    )
