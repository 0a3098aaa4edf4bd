"""Tokenizer files for the operators: read once on the driver, shipped to the tasks."""

from __future__ import annotations

import functools
import json
import os

#: Splits text as byte-level BPE files with ``use_regex`` do.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_encoder(spec: str):
    """A function from text to token ids (uint32 array) for a byte-level BPE file.

    It gives the ids of ``Tokenizer.from_str(spec).encode(text, add_special_tokens=False)``:
    the file's merge order equals the order of its ids, which is what tiktoken, several
    times faster, ranks by. A text that tiktoken cannot split (very long white space)
    goes through the tokenizers library itself.
    """
    import numpy as np
    import tiktoken

    parsed = json.loads(spec)
    to_byte = byte_characters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    del parsed

    @functools.cache
    def exact():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str):
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(exact().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
