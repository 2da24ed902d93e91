"""Token ids of whole texts by a ``tokenizers`` file, with each word encoded once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a Python worker remembers before it starts afresh; about
#: 200 bytes each.
REMEMBERED_WORDS = 900_000
#: ASCII punctuation that may end a word.
TAIL = ".,!?;:"

_loaded: dict[str, tuple] = {}


def word_encoder(path: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers.

    ``path`` is the file of a tokenizer that ignores case, drops white space and
    never joins characters across it, so that a text's ids are those of its
    words in turn.  Raises ValueError for another.  A null text has no ids.  The
    tokenizer and the ids of words seen stay with the Python worker.
    """
    if path not in _loaded:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        # An invented sample: white space of all kinds, contractions, digits and marks.
        sample = "It's  a Test,\tof wörds:\n12 3.4 \x0b\x0c (x) don't!? end."
        apart = [i for w in sample.lower().split()
                 for i in model.encode(w, add_special_tokens=False).ids]
        if model.encode(sample, add_special_tokens=False).ids != apart:
            raise ValueError(f"{path} does not encode lower-cased words on their own")
        ends = np.zeros(model.get_vocab_size(), dtype=bool)
        ends[[i for token, i in model.get_vocab().items() if token.endswith("</w>")]] = True
        _loaded[path] = (model, ends, {})
    model, ends, known = _loaded[path]

    def alone(words: list[bytes]) -> None:
        found = model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        known.update((w, np.array(x.ids, "<u4").tobytes())
                     for w, x in zip(words, found, strict=True))

    def together(words: list[bytes]) -> None:
        """Of words of letters only: one call, cut where a token ends a word."""
        [found] = model.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        cuts = np.flatnonzero(ends[ids]) + 1
        if len(cuts) != len(words):
            return alone(words)
        data, cuts = ids.tobytes(), (cuts * 4).tolist()
        known.update((w, data[a:b]) for w, a, b in zip(words, [0, *cuts], cuts, strict=False))

    def ids_of(words: pa.Array) -> pa.Array:
        """Ids of ``words``, in the same order."""
        words = words.cast(pa.large_binary()).to_pylist()
        ids = list(map(known.get, words))
        new = [w for w, i in zip(words, ids, strict=True) if i is None]
        if new:
            letters = [w for w in new if w.isalpha() or w.decode().isalpha()]
            together(letters)
            alone(list(set(new).difference(letters)))
            ids = [known[w] if i is None else i for w, i in zip(words, ids, strict=True)]
        return pa.array(ids, pa.large_binary())

    def encode(texts: list[str | None]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        # The punctuation after a word's last letter is remembered apart from the word.
        each = words.dictionary
        ended = pc.match_substring_regex(each, f"[A-Za-z][{TAIL}]+$")
        stems = pc.if_else(ended, pc.ascii_rtrim(each, TAIL), each)
        stems = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems).dictionary_encode()
        tails = pc.if_else(ended, pc.replace_substring_regex(each, "^.*[A-Za-z]", ""), "").dictionary_encode()
        both = [ids_of(part.dictionary).take(part.indices) for part in (stems, tails)]
        ids = pc.binary_join_element_wise(*both, pa.scalar(b"", pa.large_binary())).take(words.indices)
        # All ids lie in one buffer, in the order of the texts.
        _, places, data = ids.buffers()
        cuts = np.frombuffer(places, "<i8")[split.offsets].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(cuts)]

    return encode
