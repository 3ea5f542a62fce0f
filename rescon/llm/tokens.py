"""Token ids of texts, by a public byte-level tokenizer's vocabulary file."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable

from pyspark.sql import SparkSession

BYTE_BPE = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern: word endings, words, numbers, other signs and white space.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The pattern never joins what stands before and after such a place: one space
#: begins the next token, and white space before it ends one.
_CUTS = re.compile(r"(?= \S)")
_encoders: dict[str, WordEncoder] = {}


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE)


def added_tokens(ranks: str) -> dict[bytes, int]:
    """Tokens that the vocabulary has besides its rank file, such as the end of a text, with their ids.

    They stand in the JSON file of the same name; a vocabulary without one has none.
    """
    path = ranks.removesuffix(".tiktoken") + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"].encode(): t["id"] for t in json.load(file)["added_tokens"]}


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids, since most words recur.

    ``ranks`` is a rank file's content: a base64 token and its id on each line.
    At most ``remember`` words are kept; then the memory starts anew.  Names of
    special tokens in a text are ordinary text.
    """

    def __init__(self, ranks: bytes, remember: int = 300_000):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(number) for token, number in pairs}
        self.encode = tiktoken.Encoding(
            "byte_bpe", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
        ).encode_ordinary
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = _CUTS.split(text.decode("utf-8", "replace"))
        known = self.known
        missing = set(words).difference(known)
        if len(known) + len(missing) > self.remember:
            known = self.known = {}
            missing = set(words)
        for word in missing:
            known[word] = array("I", self.encode(word)).tobytes()
        return b"".join([known[w] for w in words])


def token_encoder(spark: SparkSession, ranks: str, added: dict[bytes, int] | None = None) -> Callable[[bytes], bytes]:
    """A function for tasks that gives a UTF-8 text's ids; the rank file is read here and sent along.

    A text is cut at the names of ``added`` tokens, which get their own ids;
    without them such names are ordinary text.
    """
    added = added or {}
    names = re.compile(b"(" + b"|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) + b")")
    with open(ranks, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def encode(text: bytes) -> bytes:
        if ranks not in _encoders:  # one for each Python worker
            _encoders[ranks] = WordEncoder(content.value)
        words = _encoders[ranks]
        if not any(name in text for name in added):
            return words(text)
        return b"".join(added[part].to_bytes(4, "little") if part in added else words(part) for part in names.split(text))

    return encode
