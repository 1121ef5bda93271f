"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID = np.dtype("<u4")
LATIN_LETTERS = "À-ÖØ-öø-ÿ"
# Letters and then marks, either of them possibly missing.  Marks that may begin an ending such as 's or a special token are left out.
WORD_AND_MARKS = re.compile(rf"([A-Za-z{LATIN_LETTERS}]*)([!-&(-/:;=-@\[-`{{-~]*)")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Texts are cut at ASCII white space and each distinct piece is encoded once
    and remembered.  When ``remembered`` pieces are known, those not met again
    by the time that as many others are known are forgotten.

    The tokenizer lower-cases, takes a run of letters and a run of marks apart
    and spells them in bytes.  So the word and the marks of a new piece go to
    its model one by one, and each is remembered too.  Pieces of any other
    kind are encoded many at a time with ``separator``, one of the tokenizer's
    special tokens, between them.
    """

    def __init__(self, vocabulary: str, separator: str, remembered: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer, self.separator, self.remembered = Tokenizer.from_str(vocabulary), separator, remembered
        self.model, self.separator_id = self.tokenizer.model, self.tokenizer.token_to_id(separator)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _recall(self, piece: bytes) -> bytes | None:
        """The ids of a piece if they are known, which they then stay for longer."""
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece)
            if ids is not None:
                self.known[piece] = ids
        return ids

    def forget_rare(self) -> None:
        """Let go of the pieces that were not met lately."""
        self.older = {}

    def _encode_part(self, part: str) -> bytes:
        """The ids of a run of lower-case letters or of marks."""
        key = part.encode()
        ids = self._recall(key)
        if ids is None:
            spelled = part if part.isascii() else part.translate(self.spelling)
            ids = self.known[key] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def _learn(self, pieces: Sequence[bytes]) -> None:
        others = []
        for piece in pieces:
            found = WORD_AND_MARKS.fullmatch(piece.decode())
            if found:
                word, marks = found.groups()
                self.known[piece] = (self._encode_part(word.lower()) if word else b"") + (self._encode_part(marks) if marks else b"")
            else:
                others.append(piece)
        self._encode_others(others)

    def _encode_others(self, pieces: Sequence[bytes]) -> None:
        special = [p for p in pieces if b"<|" in p]
        plain = [p for p in pieces if b"<|" not in p]
        for piece in special:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            self.known[piece] = np.array(ids, ID).tobytes()
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        encoded = self.tokenizer.encode_batch_fast([self.separator.join(p.decode() for p in g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            ids = np.array(encoding.ids, ID)
            ends = [*np.flatnonzero(ids == self.separator_id).tolist(), len(ids)]
            begin, raw = 0, ids.tobytes()
            for piece, end in zip(group, ends, strict=True):
                self.known[piece] = raw[4 * begin:4 * end]
                begin = end + 1

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn([piece for piece in distinct if self._recall(piece) is None])
        encoded = [self.known[piece] for piece in distinct]

        # The ids of the distinct pieces lie in one array; each text takes them from there in its own order.
        ids = np.frombuffer(b"".join(encoded), ID)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID.itemsize
        order, offsets, begins = coded.indices.to_numpy(), words.offsets.to_numpy(), np.cumsum(sizes) - sizes
        result = []
        for begin, end in zip(offsets.tolist(), offsets[1:].tolist()):
            own = order[begin:end]
            taken = sizes[own]
            ends = np.cumsum(taken)
            result.append(ids[np.repeat(begins[own] - ends + taken, taken) + np.arange(taken.sum())].tobytes())
        return result


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str, separator: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(vocabulary, separator)
