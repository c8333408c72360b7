"""SentencePiece encoding and decoding with a merge-type (BPE) model.

BPE has a property that spares the merging: every prefix of a word has one last token, and
a token can end a prefix exactly if it is compatible with the last token of the prefix
before it.  So an automaton finds all pieces in a word, a table keeps the last token of
each prefix, and the ids are read off backwards.  Two tokens are compatible if merging
their joined text gives the two back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitwright.llm.words import hold, one_array, slices

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Words whose ids a worker remembers; at the limit it starts anew.
REMEMBERED = 600_000


class _Words(dict):
    """Ids of words, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.find = find

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.find(word)
        return found


class PieceCodec:
    """Encoder and decoder for one model: BPE, bytes for unknown characters, no text normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = {library.id_to_piece(i): i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.rank = {p: -library.get_score(i) for p, i in plain.items()}
        self.characters = {p for p in plain if len(p) == 1}
        self.surface = [b""] * len(ids)
        self.number = [int(i).to_bytes(4, "little") for i in ids]
        self.text = {}
        self.automaton = ahocorasick.Automaton()
        for p, i in plain.items():
            self.surface[i], self.text[i] = p.replace(SPACE, " ").encode(), p
            if len(self._merge(p)) == 1:  # else no text ever gives this piece
                self.automaton.add_word(p, (i, len(p)))
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.automaton.make_automaton()
        #: Neighbouring characters inside pieces: between any others a text can be cut.
        self.joined = {p[k : k + 2] for p in plain for k in range(len(p) - 1)}
        self.edges: dict[int, tuple[list, list]] = {}
        self.fits: dict[int, bool] = {}
        self.words = _Words(self._word)

    def _merge(self, text: str, down_to: int = 1) -> list[str]:
        """Plain BPE on a short text: join the best pair, the leftmost of equals, until none is a piece."""
        parts, rank = list(text), self.rank
        while len(parts) > down_to:
            best, at = min((rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int) -> tuple[list, list]:
        """The parts that stand at the left and at the right end of a token while it is merged.

        Each with the ranks of the merges that make it and that take it into the next.
        """
        if token not in self.edges:
            ends = []
            for side in (0, -1):
                part, until, found = self.text[token], np.inf, []
                while len(part) > 1:
                    found.append((part, self.rank[part], until))
                    part, until = self._halves(part)[side], self.rank[part]
                ends.append([*found, (part, -np.inf, until)])
            self.edges[token] = tuple(ends)
        return self.edges[token]

    def _halves(self, piece: str) -> tuple[str, str]:
        """What the last merge of a piece joins."""
        parts = self._merge(piece, 2)
        return parts[0], parts[1]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no merge across the two tokens comes before those that make them.

        Of equal merges the left one comes first.
        """
        for x, made_x, until_x in self._edge(a)[1]:
            for y, made_y, until_y in self._edge(b)[0]:
                across = self.rank.get(x + y)
                if across is not None:
                    time = max(across, made_x, made_y)
                    if time < until_x and time <= until_y:
                        return False
        return True

    def _run(self, text: str) -> bytes:
        """Ids of a text whose characters are all pieces."""
        last, size, fits = [-1] * (len(text) + 1), [0] * (len(text) + 1), self.fits
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = end - length
                if before:
                    pair = last[before] << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._compatible(last[before], token)
                    if not fit:
                        continue
                last[end], size[end] = token, length
        ids, at = [], len(text)
        while at:
            ids.append(self.number[last[at]])
            at -= size[at]
        return b"".join(ids[::-1])

    def _word(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers; characters that are no pieces become bytes."""
        if len(text) > 2 and text[-2:] not in self.joined:  # mostly a punctuation mark
            return self.words[text[:-1]] + self.words[text[-1]]
        found, start = b"", 0
        if not self.characters.issuperset(text):
            for k, c in enumerate(text):
                if c not in self.characters:
                    found += self._run(text[start:k]) + b"".join(self.number[self.bytes[b]] for b in c.encode())
                    start = k + 1
        return found + self._run(text[start:])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text with begin and end, as little-endian 32-bit numbers; null is empty."""
        if len(self.words) > REMEMBERED:
            self.words = _Words(self._word)
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        if not text:
            return self.number[self.begin] + self.number[self.end]
        text = " " + text.replace(SPACE, " ")
        if "  " in text:  # a run of spaces belongs to the word after it
            text = re.sub(" +", lambda run: " " + SPACE * len(run[0]), text)[1:]
        else:
            text = text.replace(" ", " " + SPACE)[1:]
        words = text.replace("\n", " \n ").split(" ")  # no piece holds a line end
        return b"".join([self.number[self.begin], *map(self.words.__getitem__, words), self.number[self.end]])

    def decode(self, ids: bytes) -> str:
        """The text of ids, without begin, end and the space that encoding puts in front."""
        found = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.removeprefix(b" ").decode(errors="replace")


def encode_and_decode(docs: DataFrame, model: bytes, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row with the ``ids`` of its whole text and the ``decoded`` text.

    Null counts as empty, which encodes to begin and end alone and decodes to an empty text.
    """
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(text_col).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.encode(t) for t in one_array(part["text"]).to_pylist()]
                yield pa.record_batch({"row": part["row"], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(codec.decode, ids), pa.string())})

    found = rows.mapInArrow(code, f"row {rows.schema['row'].dataType.simpleString()}, ids binary, decoded string")
    return found.select(*[F.col(f"row.`{c}`") for c in keep], "ids", "decoded")


def _codec(model: bytes) -> PieceCodec:
    """One codec for each worker process, which later tasks use again."""
    return hold(f"pieces {hashlib.sha256(model).hexdigest()}", lambda: PieceCodec(model))
