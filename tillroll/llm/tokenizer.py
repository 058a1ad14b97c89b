"""Token ids of whole texts, through a cache of the chunks that texts are made of.

Texts consist mostly of chunks seen before.  A tokenizer whose pre-tokens never
span a chunk border gives a text the ids of its chunks one after the other, so
each worker encodes a chunk once and looks it up from then on.  Two kinds of
tokenizer qualify: those that drop white space (chunks: words between ASCII
white space) and byte-level ones whose pre-tokens carry one leading space
(chunks start at a single space before a visible character).  Any other
tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

from tillroll.llm.recent import Recent

# Chunks in use that a worker remembers, besides twice as many newer ones, at some 200 bytes each.
CACHE_CHUNKS = 60_000
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE = re.compile(rf"( ?[{_LATIN}]+)?([!-/:-@\[-`{{-~]*)")
# A mark right behind a letter: the marks begin a pre-token of their own, so a space may go between.
_GLUED_MARK = re.compile(rb"[.,;:!?](?<=[A-Za-z].)")
_SPACE_LED = re.compile(r" (?=\S)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``).

    Jobs read it once and send the text along, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class ChunkEncoder(Recent):
    """Maps chunks to their ids (little-endian unsigned 32-bit), encoding those not yet seen."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(CACHE_CHUNKS)
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self._tokenize = self.tokenizer.model.tokenize
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        steps = config.get("normalizer") or {}
        steps = [(n["type"], n.get("content")) for n in steps.get("normalizers", [steps] if steps else [])]
        split = config.get("pre_tokenizer") or {}
        first = split.get("pretokenizers", [split])[0]
        plain = config["model"]["type"] == "BPE" and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in config["added_tokens"])
        self.drops_space = plain and steps == [("NFC", None), ("Replace", " "), ("Lowercase", None)] and (
            first.get("type"), first.get("behavior"), first.get("invert")) == ("Split", "Removed", True)
        self.space_led = plain and not steps and first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]
        added = {t["content"] for t in config["added_tokens"]}
        self.simple = self.drops_space or self.space_led and not any(_SIMPLE.fullmatch(t) for t in added)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [" ", *filter(re.compile(f"[{_LATIN}]").match, map(chr, range(256)))]
        self.bytes_as_text = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})

    def ids(self, text: str) -> bytes:
        """The text's ids without begin, end or other added tokens, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.chunks(text)))

    def chunks(self, text: str) -> list:
        """Pieces of the text that can be encoded one by one."""
        if self.drops_space:
            return _GLUED_MARK.sub(rb" \g<0>", text.encode()).split()
        if self.space_led:
            first, *rest = _SPACE_LED.split(text)
            return [first, *(" " + chunk for chunk in rest)]
        return [text]

    def compute(self, chunk: bytes | str) -> bytes:
        """A Latin word and the punctuation behind it are two pre-tokens, which the model takes directly."""
        if isinstance(chunk, bytes):
            if self.drops_space and chunk.isalpha():  # ASCII letters only: nothing to fold but case
                return self._model_ids(chunk.lower().decode())
            chunk = chunk.decode()
        if self.simple and (m := _SIMPLE.fullmatch(chunk)):
            word, marks = m[1], m[2]
            if word and marks:
                return self[self._key(word)] + self[self._key(marks)]
            word = (chunk.lower() if self.drops_space else chunk).translate(self.bytes_as_text)
            return self._model_ids(word)
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def _model_ids(self, word: str) -> bytes:
        return array("I", [t.id for t in self._tokenize(word)]).tobytes()

    def _key(self, chunk: str) -> bytes | str:
        return chunk.encode() if self.drops_space else chunk


_encoder_of = cache(ChunkEncoder)
_latest: list = [None, None]


def encoder(definition: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer definition.

    Each task brings its own copy of the definition, which has megabytes; it is
    compared with those known when it is new, not for every text.
    """
    if _latest[0] is not definition:
        _latest[:] = definition, _encoder_of(definition)
    return _latest[1]
