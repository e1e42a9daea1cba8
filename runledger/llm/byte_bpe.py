"""Byte-level BPE encoding with the `tokenizers` library, caching each distinct word's token IDs per task."""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from runledger.llm import chunks, texts

# UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = texts.WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


class ByteBpe:
    """A byte-level BPE tokenizer definition, loaded on the driver and sent to the tasks that need it."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        splits_words = (
            _PRE_TOKENIZER_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
        )
        plain_tokens = not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
        if not (splits_words and plain_tokens) or any(
            config[step] for step in ("normalizer", "truncation", "padding")
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        added_token_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._starts_word = ~texts.byte_lookup_table(
            _WHITESPACE_LEAD_BYTES + added_token_lead_bytes
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a batch encoder whose token IDs exactly match those of `tokenizers`, with no special tokens added."""
        tokenize = partial(
            Tokenizer.from_str(self._definition).encode, add_special_tokens=False
        )
        cache = chunks.ChunkCache(lambda words: [tokenize(word).ids for word in words])

        def encode(batch: pa.Array) -> pa.ListArray:
            # The tokenizer always splits before the last space preceding a word.
            data, text_offsets = texts.utf8_bytes(batch)
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            return cache.encode(
                chunks.cut(
                    data, text_offsets, spaces[self._starts_word[data[spaces + 1]]]
                )
            )

        return encode
