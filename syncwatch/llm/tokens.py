"""Token ids of texts under a byte-level BPE vocabulary file.

The file is the JSON that the ``tokenizers`` library reads. Its merges are applied by
``tiktoken``, which gives the same ids about eight times faster; a special token's string
inside a text becomes that token's id, as it does there by default.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the n-th other byte as U+0100 + n."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file, read once in each process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: White space in a row from which on the pattern's search gives up inside ``tiktoken``.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


@lru_cache(maxsize=4)
def _load_slow(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text of any length. One with very long white space goes to ``tokenizers`` itself."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return np.array(_load_slow(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return load(path).encode_to_numpy(text, allowed_special="all")
