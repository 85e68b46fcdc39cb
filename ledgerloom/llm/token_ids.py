"""Token ids of whole texts under a byte-level BPE tokenizer.

``tokenizers`` defines the ids; ``tiktoken`` finds the same ones in about a third of the
time, as long as the ids follow the order of the merges. What it can't split, the
tokenizer itself encodes.
"""

from __future__ import annotations

import json
import os

import numpy as np

# How a byte-level tokenizer splits text before it merges: contractions, then runs of
# letters, numbers, other marks and white space, each with a leading space if there is one.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it can be
    printed, else the next free one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes rows of text with the tokenizer in ``definition`` (the JSON of its file), a
    byte-level BPE whose ids follow its merges."""

    def __init__(self, definition: str, end_id: int = 0):
        import tiktoken

        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        if any(vocabulary[m] != 256 + i for i, m in enumerate(joined)):
            raise ValueError("the token ids do not follow the order of the merges")
        letters = _byte_letters()
        self.fast = tiktoken.Encoding(
            "byte-level", pat_str=_SPLIT, mergeable_ranks={bytes(letters[c] for c in t): i for t, i in vocabulary.items()},
            special_tokens={t["content"]: t["id"] for t in parts["added_tokens"]},
        )
        self.definition = definition
        self.end_id = end_id

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # A very long run of mixed white space.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            plain = Tokenizer.from_str(self.definition)
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, each row's followed by the end id, and the
        rows' offsets into it."""
        raw, end = data.tobytes(), np.array([self.end_id], np.uint32)
        found = [self.ids(raw[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        ids = [part for one in found for part in (one, end)]
        sizes = np.array([len(one) + 1 for one in found], np.int64)
        return np.concatenate(ids) if ids else end[:0], np.append(0, np.cumsum(sizes))
