"""Tiny ONNX models with synthetic weights for tests.

They have the interface of a real transformer export (token ids in, a vector per token out), so
batching, windowing and pooling are all exercised, but the output values are meaningless.
"""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from reviewmill.sources.filesystem import resolve_arrow_path

FLOAT, INT64 = 1, 7


def write_model(model_dir: str, embeddings: np.ndarray) -> None:
    """Write a byte-level tokenizer and an ONNX graph that looks up each token in ``embeddings``."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE({symbol: token_id for token_id, symbol in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    files = {
        "tokenizer.json": tokenizer.to_str().encode(),
        "model.onnx": _build_lookup_graph(embeddings.astype("<f4")),
    }
    fs, path = resolve_arrow_path(model_dir)
    fs.create_dir(path)
    for name, content in files.items():
        with fs.open_output_stream(f"{path}/{name}") as stream:
            stream.write(content)


def _build_lookup_graph(embeddings: np.ndarray) -> bytes:
    def encode_value_info(name: str, elem_type: int, *axes: str) -> bytes:
        shape = _encode_message(*[(1, _encode_message((2, axis))) for axis in axes])
        return _encode_message(
            (1, name),
            (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
        )

    dims = [(1, size) for size in embeddings.shape]
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (
            5,
            _encode_message(*dims, (2, FLOAT), (8, "table"), (9, embeddings.tobytes())),
        ),
        (11, encode_value_info("input_ids", INT64, "batch", "tokens")),
        (12, encode_value_info("states", FLOAT, "batch", "tokens", "width")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
