"""Byte-pair encoding as a streaming transducer, and its decoder.

An encoding is the right one exactly when every two neighbouring tokens stay
apart when their joined text is encoded alone.  So each position of a word has
one possible last token, found from the positions before it, and reading on
never changes it.  The lookahead that the merge list requires is its longest
token: a later token starts within that distance, so tokens that all those
starts agree on are final and are emitted.  Memory stays constant however
long a word is.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.work import small_batches, with_fields

#: Entries after which a worker's caches start anew.
CACHED = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


#: Stands for the word-end suffix inside the transducer.
END = "\0"


class Bounded(dict):
    """A dictionary that computes missing values and empties itself when full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Transducer:
    """Encodes and decodes texts with a vocabulary file of the tokenizers library.

    Takes the file's content.  Files with lower-casing normalizers, a split
    pattern, byte letters and an optional word-end suffix are supported.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        # the suffix of a word's last token becomes one letter, which ends every word
        suffix = model["end_of_word_suffix"]
        self.end = END if suffix else ""
        short = (lambda t: t.replace(suffix, END)) if suffix else str
        self.codes = {short(t): np.uint16(i).tobytes() for t, i in model["vocab"].items()}
        self.merges = [tuple(map(short, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.ranks = {m: k for k, m in enumerate(self.merges)}
        self.made = {a + b: k for k, (a, b) in enumerate(self.merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.lookahead = max(map(len, self.codes))
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.joined = spec["decoder"] is None
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = byte_letters()
        self.bytes = {c: b for b, c in enumerate(self.letters)}
        self.apart = Bounded(self._apart)
        self.words = Bounded(lambda word: b"".join(self.stream(word)))
        self.chunks = Bounded(self._chunk)

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether the second token can follow the first; an empty first one is the word's start.

        Undoes the merges that made the two tokens, the latest first (of equal
        ones, the right one), and looks for a merge of the parts that touch
        which would have come before the one undone.
        """
        left, right = pair
        before = 1 << 60
        while left:
            if self.ranks.get(pair, before) < before:
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                break
            if a > b:
                before, left = a, self.merges[a][1]
            else:
                before, right = b + 1, self.merges[b][0]
            pair = left, right
        return True

    def stream(self, word: str, block: int = 4096) -> Iterator[bytes]:
        """Yields the ids of a word's tokens, two bytes each, as soon as they are final."""
        word += self.end
        codes, apart, lookahead, n = self.codes, self.apart, self.lookahead, len(word)
        start, last = 0, [""]  # last[k]: the token that ends at start + k
        for i in range(1, n + 1):
            for j in range(i - 1, max(start, i - lookahead) - 1, -1):
                token = word[j:i]
                if token in codes and apart[last[j - start], token]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for {word[start:i][-20:]!r}")
            if i == n or i - start >= block:
                ends = set(range(max(start + 1, i - lookahead + 1), i + 1)) if i < n else {n}
                while len(ends) > 1:  # back to the end that all possible continuations share
                    top = max(ends)
                    ends.discard(top)
                    ends.add(top - len(last[top - start]))
                at = stable = ends.pop()
                out = []
                while at > start:
                    out.append(last[at - start])
                    at -= len(out[-1])
                if out:
                    yield b"".join([codes[t] for t in reversed(out)])
                    last, start = last[stable - start :], stable

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isprintable():  # such letters stand for themselves
            words = self.pattern.findall(chunk.lower())
        else:
            text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
            words = ("".join(map(self.letters.__getitem__, w.encode())) for w in self.pattern.findall(text))
        return b"".join([self.words[w] if len(w) <= 64 else b"".join(self.stream(w)) for w in words])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens spelled out in it get their own ids."""
        out = []
        for k, part in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(np.uint16(self.special[part]).tobytes())
            else:
                odd = not part.isascii() or any(c in part for c in "\x1c\x1d\x1e\x1f")
                chunks = regex.split(r"\s+", part) if odd else part.split()
                out += [self.chunks[c] if len(c) <= 64 else self._chunk(c) for c in chunks]
        return np.frombuffer(b"".join(out), np.uint16)

    def decode(self, ids) -> str:
        """The text of ids: token names one space apart, or the bytes they stand for read as UTF-8."""
        names = map(self.names.__getitem__, ids)
        if self.joined:
            return " ".join(names)
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        read = [reader.decode(bytes(map(self.bytes.__getitem__, n))) if n not in self.special else reader.decode(b"", True) + n for n in names]
        return "".join(read) + reader.decode(b"", True)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Adds ``ids`` (array of int) to every row, the token ids of its text.

    ``vocabulary`` is the content of a vocabulary file.  With ``decoded``, a
    column of that name gets the text that the ids stand for.  A null text
    counts as empty and has no ids.  Rows keep their other columns, except
    one that is called like a new column, which is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    new = ["ids", *([decoded] if decoded else [])]
    kept = docs.select(*[c for c in docs.columns if c not in new and c != text], F.col(text).alias("text to encode"))
    others = kept.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Transducer(content.value)
        for batch in small_batches(batches):
            found = [coder.encode(t.as_py() or "") for t in batch["text to encode"]]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            columns = [batch[c] for c in others]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).astype(np.int32))))
            if decoded:
                columns.append(pa.array([coder.decode(x.tolist()) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*others, *new])

    added = "ids array<int>" + f", `{decoded}` string" * bool(decoded)
    return kept.mapInArrow(run, with_fields(kept.select(*others).schema, added))
