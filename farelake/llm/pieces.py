"""Encode a corpus to SentencePiece token ids and decode it back, matching the library's output exactly.

Each task pretokenizes its texts into words, encodes each distinct word once using ``prefix_table``, and assembles each
text's ids with array operations. No shuffle is needed. The library is only used to load and validate the model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from farelake.llm.frames import batch_slices, select_id_and_text, slice_by_size
from farelake.llm.prefix_table import PrefixTable
from farelake.llm.words import to_list_array, sizes_to_offsets, to_utf8_buffer

MODEL_FILE = "piece_bpe_32k.model"

# The marker SentencePiece uses for a space.
_SPACE_MARK = "▁"
# Use larger slices than usual, because the fraction of distinct words drops as slices grow.
_SLICE_BYTES = 8 * 1024**2
_SLICE_IDS = 2 * 1024**2
_VALIDATION_TEXT = " Unbelievably,  ＡＢ ﬁnds\t12,345 \U0001f9ab tokenizations!  "


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback that prepends a space to the text and applies no other normalization.

    ``scores`` and ``ids`` are keyed by piece text. ``surfaces`` holds the decoded bytes of every id, followed by a
    second copy without the leading space, for use at the start of a text.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to ``MODEL_FILE`` in the directory set by ``TOKENIZER_DIR``."""
        sp = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        )
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_tokens = {id_: b"" for id_ in range(len(sp)) if sp.is_control(id_)}
        special_tokens |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        special_tokens[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        pieces = [
            sp.id_to_piece(id_).replace(_SPACE_MARK, " ") for id_ in range(len(sp))
        ]
        ids = {
            piece: id_ for id_, piece in enumerate(pieces) if id_ not in special_tokens
        }
        surfaces = [
            special_tokens.get(id_, piece.removeprefix(prefix).encode())
            for prefix in ("", " ")
            for id_, piece in enumerate(pieces)
        ]
        scores = {piece: sp.get_score(id_) for piece, id_ in ids.items()}
        model = cls(scores, ids, byte_ids, sp.unk_id(), pa.array(surfaces))
        ids_match = model.encode(
            pa.array([_VALIDATION_TEXT]), PrefixTable(scores)
        ).to_pylist() == [sp.encode(_VALIDATION_TEXT)]
        if not ids_match or any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(
                "Only byte-pair models with byte fallback, split at spaces and not normalized, will do."
            )
        return model

    def encode(self, texts: pa.Array, table: PrefixTable) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, offsets = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        order = pc.sort_indices(dict_array.dictionary).to_numpy()
        encoded = self._encode_sorted(
            dict_array.dictionary.take(order).to_pylist(), table
        )
        ids_by_word = encoded.take(np.argsort(order)[dict_array.indices.to_numpy()])
        return to_list_array(
            ids_by_word.flatten(), ids_by_word.offsets.to_numpy()[offsets]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self.surfaces) // 2
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self.unknown_id)
        nonempty = np.append(
            np.flatnonzero((pc.binary_length(self.surfaces).to_numpy() > 0)[ids]),
            len(ids),
        )
        first_nonempty = nonempty[np.searchsorted(nonempty, offsets[:-1])]
        ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
        text_bytes = pc.binary_join(
            to_list_array(self.surfaces.take(ids), offsets), b""
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])

    def _encode_sorted(self, words: list[str], table: PrefixTable) -> pa.Array:
        """Encode sorted words in reverse, matching the order of their pieces, so one final reversal restores both."""
        vocab, ids, offsets = self.ids, [], [0]
        for pieces in table.pieces_backwards(reversed(words)):
            for piece in pieces:
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            offsets.append(len(ids))
        return to_list_array(
            np.array(ids, np.int32)[::-1], len(ids) - np.array(offsets)[::-1]
        )


def encode_corpus(
    corpus: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, the full text's token ``ids`` and, optionally, the ``decoded`` text for each corpus row.

    No BOS or EOS tokens are added, so null or empty text yields an empty list. Ties go to the leftmost merge. Null
    document ids and duplicate rows are preserved, other columns are ignored, and an empty corpus returns no rows.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PrefixTable(model.scores)
        for batch in batch_slices(batches, _SLICE_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"], table)}
            )
            yield (
                encoded.append_column("decoded", model.decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    return select_id_and_text(corpus).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_corpus(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string, and BOS and EOS tokens are skipped. Null or out-of-vocabulary ids decode
    to the unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["ids"].value_lengths(), _SLICE_IDS):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": model.decode(batch["ids"][rows]),
                    }
                )

    ids_df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("ids", array()).alias("ids"),
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, a boundary no piece crosses. Return the words and per-text offsets."""
    plain = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
    data, offsets = to_utf8_buffer(
        pc.if_else(
            pc.equal(plain, ""), plain, pc.binary_replace_slice(plain, 0, 0, " ")
        )
    )
    is_start = np.append(data == ord(" "), True)
    is_start[1:-1] &= ~is_start[:-2]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, offsets)
