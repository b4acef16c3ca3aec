"""Build synthetic unigram model files for tests from another model's pieces."""

import math
import struct

from termlens.llm.pieces import piece_costs

# Field numbers and enum values from the SentencePiece model protobuf schema.
PIECE, TRAINER = 1, 2
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK = 3, 35
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM = 1


def _encode_varint(value):
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_field(field_number, value):
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_piece(text, piece_type, score=0.0):
    return _encode_field(
        PIECE,
        _encode_field(TEXT, text.encode())
        + _encode_field(SCORE, score)
        + _encode_field(KIND, piece_type),
    )


def as_unigram_model(model, *, byte_fallback):
    """Return a serialized unigram model whose piece probabilities follow Zipf's law.

    Like most models, it collapses repeated whitespace.
    """
    fields = [_encode_piece("<unk>", UNKNOWN)]
    if byte_fallback:
        fields += [_encode_piece(f"<0x{byte:02X}>", BYTE) for byte in range(256)]
    piece_ids = list(piece_costs(model))
    harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
    for rank, piece_id in enumerate(piece_ids, start=1):
        fields.append(
            _encode_piece(
                model.id_to_piece(piece_id), NORMAL, -math.log(rank * harmonic_sum)
            )
        )
    trainer_spec = _encode_field(MODEL_TYPE, UNIGRAM) + _encode_field(
        BYTE_FALLBACK, byte_fallback
    )
    return b"".join([*fields, _encode_field(TRAINER, trainer_spec)])
