"""SentencePiece encoding and decoding by a weighted finite-state transducer.

A text is normalised to characters, and a transducer turns them into pieces.  Its
states are the piece just read, so that its arcs can tell which piece may follow
which: by the merges of a byte-pair model, a sequence of pieces is the model's
encoding exactly if each neighbouring two are the encoding of their own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).  Arcs that break
this weigh infinitely much, and a character without a piece takes the arcs of its
bytes at a high cost.  The shortest path in the tropical semiring (least sum of
weights) is the encoding.
"""

from __future__ import annotations

import re
from math import inf

import numpy as np
from pyspark.sql import DataFrame

from chirpflow.llm.texts import add_columns

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Weight of an arc for a piece, and of one for a character's bytes.
PIECE, BYTES = 1.0, 1e6
#: Words, their parts and pairs that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000

WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

_compiled: dict[str, Transducer] = {}


class Transducer:
    """Compiled from a SentencePiece file of the byte-pair kind with byte fallback
    and without character rules of its own; ValueError for another."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_of: dict[int, bytes] = {}
        by_byte: dict[int, int] = {}
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                by_byte[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        # Invented samples: letters that usual normalisers change, and outer spaces.
        if len(by_byte) < 256 or model.normalize(" ﬁ Ａ  ") != SPACE * 2 + (
                f"ﬁ{SPACE}Ａ{SPACE}{SPACE}"):
            raise ValueError(f"{path} has no byte fallback or normalises characters")
        self.byte_ids = [by_byte[b] for b in range(256)]
        #: What each arc emits: a piece's id, or the bytes of a character without a piece.
        self.emits = {p: (i,) for p, i in self.ids.items()}
        self.arcs = ahocorasick.Automaton()
        for piece in self.ids:
            self.arcs.add_word(piece, (piece, len(piece), PIECE))
        for letter in {c for p in self.ids for c in p} - self.ids.keys():
            self.emits[letter] = self.as_bytes(letter)
            self.arcs.add_word(letter, (letter, 1, BYTES))
        self.arcs.make_automaton()
        #: No piece holds two characters side by side but these: texts fall apart elsewhere.
        self.joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        #: Ids of words with a space before them, and of parts that no piece joins to others.
        self.words: dict[str, bytes] = {}
        self.segments: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def as_bytes(self, letter: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in letter.encode("utf-8", "surrogatepass"))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the model's merges: best score first, then leftmost."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -inf) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > -inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -inf)
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether a model's encoding can hold the two side by side; any piece can come first."""
        known = self.follows[left, right] = not left or self.merged(left + right) == [left, right]
        return known

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Composes the transducer with a text and returns the ids on the best path.

        The start of a text has one encoding, so one state at each place is
        reached at a finite weight.  Arcs come in the order of their ends.
        """
        if len(text) == 1 and text not in self.emits:
            return self.as_bytes(text)
        weights, pieces = [0.0, *[inf] * len(text)], [""] * (len(text) + 1)
        known = self.follows.get
        for last, (piece, length, weight) in self.arcs.iter(text):
            start = last + 1 - length
            weight += weights[start]
            if weight < weights[last + 1]:
                allowed = known((pieces[start], piece))
                if allowed or allowed is None and self.may_follow(pieces[start], piece):
                    weights[last + 1], pieces[last + 1] = weight, piece
        if weights[-1] == inf:
            raise ValueError("no path: cut the text where no piece joins its characters")
        path, at = [], len(text)
        while at:
            path.append(pieces[at])
            at -= len(pieces[at])
        return tuple(i for p in reversed(path) for i in self.emits[p])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null or empty one has none."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.words) + len(self.segments) + len(self.follows) > REMEMBERED:
            self.words.clear()
            self.segments.clear()
            self.follows.clear()
        words = text.split(" ")
        if "" in words or SPACE in text:
            # Pieces hold the space mark at their start only: a word starts at the spaces before it.
            words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
        found = list(map(self.words.get, words))
        if None in found:
            found = [self.learn(w) if ids is None else ids for w, ids in zip(words, found, strict=True)]
        return np.frombuffer(b"".join(found), np.int32)

    def learn(self, word: str) -> bytes:
        """Ids of a word with one space before it."""
        ids = self.ids_of(SPACE + word)
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def ids_of(self, segment: str) -> bytes:
        """Ids of characters between two places where no piece joins them."""
        cuts = [0, *(i for i in range(1, len(segment)) if segment[i - 1:i + 1] not in self.joined),
                len(segment)]
        ids = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = segment[a:b]
            known = self.segments.get(part)
            if known is None:
                known = np.array(self.shortest_path(part), np.int32).tobytes()
                if len(part) < len(segment):  # ``words`` has the whole ones
                    self.segments[part] = known
            ids.append(known)
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        return data.decode("utf-8", "replace").removeprefix(" ")


def transducer(path: str) -> Transducer:
    """The compiled transducer, which stays with the Python worker."""
    if path not in _compiled:
        _compiled[path] = Transducer(path)
    return _compiled[path]


def encode_pieces(docs: DataFrame, model: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``piece_ids``, an array: empty for a null or empty text."""
    return add_columns(docs, text, "piece_ids array<int>",
                       lambda: lambda texts: ((transducer(model).encode(t),) for t in texts), keep)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "piece_ids", keep=None) -> DataFrame:
    """``encoded`` with ``decoded_text``; null ids give an empty text."""
    return add_columns(encoded, ids, "decoded_text string",
                       lambda: lambda rows: ((transducer(model).decode(r or []),) for r in rows),
                       keep)
