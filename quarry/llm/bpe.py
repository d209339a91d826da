"""Byte-pair encoding of texts, by dynamic programming over the prefixes of each word, and decoding.

The usual encoder merges pairs again and again.  This one uses a fact about merge rules: a prefix of
a word has exactly one encoding, and a row of tokens is that encoding when every pair of neighbours
in it is one that the merge rules leave alone.  So one pass over a word that stores the last token of
every prefix is enough: an automaton of all tokens reports those that end at each position, and the
one that is compatible with the last token of the shorter prefix is stored.  Following these tokens
back from the end of the word gives its ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents

VOCABULARY = "word_bpe_49k.json"
WORD_END = "\n"  # stands for the end-of-word mark; byte-level text never holds a line feed
CACHED_PIECES = 100_000  # in each of two generations
CACHED_PAIRS = 500_000
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to Python, but not to the vocabularies


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it is
    printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a vocabulary file whose words end in a mark (``spec``: its JSON text).

    Texts are normalised as the file asks: composed characters, lower case, white space dropped.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        names = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names = {i: t for t, i in (model["vocab"] | names).items()}
        self.specials = names
        self.decimal = {i: str(i) for i in self.names}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(names, key=len, reverse=True))) + ")") if names else None
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = _byte_letters()

        def marked(token: str) -> str:
            return token[:-len(suffix)] + WORD_END if token.endswith(suffix) else token

        self.ids = {marked(t): i for t, i in model["vocab"].items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(marked(a), marked(b)): n for n, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.starts = {t[:n] for t in self.ids for n in range(len(t) + 1)}
        self.states: dict[str, tuple] = {}
        self.root = self._state("")
        self.sizes = {i: len(t) for t, i in self.ids.items()}
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _state(self, seen: str) -> tuple[dict, tuple, str]:
        """The automaton's state after text that ends in ``seen``, the longest ending that begins a
        token: moves by letter (filled as they are met), and the tokens that end here with their sizes."""
        if seen not in self.states:
            ends = [seen[n:] for n in range(len(seen)) if seen[n:] in self.ids]
            self.states[seen] = ({}, tuple((self.ids[t], len(t)) for t in ends), seen)
        return self.states[seen]

    def _move(self, state: tuple, letter: str) -> tuple[dict, tuple, str]:
        seen = state[2] + letter
        while seen not in self.starts:
            seen = seen[1:]
        state[0][letter] = found = self._state(seen)
        return found

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of ``token`` (side 0: left, 1: right) while its letters are being put
        together, each with the rule that ends its time there."""
        found, until = [], len(self.ranks)
        while True:
            found.append((token, until))
            if token not in self.halves:
                return found
            until = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these neighbours as they are (``left`` -1: start of a word).

        They do unless a rule joins something at the left token's right end to something at the right
        token's left end before other rules have used either up; of equal rules the leftmost acts first.
        """
        found = left < 0 or not any(
            self.ranks.get((a, b), len(self.ranks)) < until_a and self.ranks[a, b] <= until_b
            for a, until_a in self._edge(self.tokens[left], 1) for b, until_b in self._edge(self.tokens[right], 0))
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[left << 32 | right] = found
        return found

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word, from the stored last token of each of its prefixes."""
        found = self.known.get(word) or self._earlier(word)
        if found is not None:
            return found
        text = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        last: list[int | None] = [-1]  # of each prefix, by its length; the end mark counts as a letter
        state, pairs = self.root, self.pairs.get
        for at, letter in enumerate(text + WORD_END, 1):
            state = state[0].get(letter) or self._move(state, letter)
            for token, size in state[1]:
                before = last[at - size]
                if before is not None:
                    fits = pairs(before << 32 | token)
                    if fits or (fits is None and self.compatible(before, token)):
                        last.append(token)
                        break
            else:
                last.append(None)
        ids, at = [], len(text) + 1
        while at > 0:
            ids.append(last[at])
            at -= self.sizes[last[at]]
        return self._remember(word, tuple(reversed(ids)))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of a stretch of text without white space; those of frequent ones are remembered."""
        found = self.known.get(piece) or self._earlier(piece)
        if found is not None:
            return found
        if piece.isalpha():
            return self.encode_word(piece)
        return self._remember(piece, tuple(chain.from_iterable(map(self.encode_word, self.words.findall(piece)))))

    def _earlier(self, piece: str) -> tuple[int, ...] | None:
        """What the older generation knows; what is still in use moves on to the present one."""
        found = self.older.get(piece)
        return found and self._remember(piece, found)

    def _remember(self, piece: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(self.known) >= CACHED_PIECES:
            self.known, self.older = {}, self.known
        self.known[piece] = ids
        return ids

    def _plain(self, text: str) -> Iterator[int]:
        if text.isascii():
            text = text.lower()
        else:  # a capital sigma has one small form here, wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = [text] if SEPARATORS.search(text) else text.split()
        return chain.from_iterable(map(self.encode_piece, pieces))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; NULL and white space have none.  Names of special tokens become their ids."""
        if not text:
            return []
        if self.special is None or "<" not in text:
            return list(self._plain(text))
        return [i for part in self.special.split(text)
                for i in ([self.specials[part]] if part in self.specials else self._plain(part))]

    def decode(self, ids: list[int]) -> str:
        """The tokens' names with a space between them, which is how such a vocabulary without a
        decoder of its own writes them."""
        return " ".join(map(self.names.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """One encoder per Python process and vocabulary."""
    return WordEncoder(spec)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def with_token_ids(df: DataFrame, text: str = "text", out: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``df`` with the ids of each ``text`` in ``out`` (a column of that name is replaced).

    NULL and empty texts get an empty list.  The vocabulary file has a fixed size, is read once where
    the job is started and travels with it.  Only the texts go through Python.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encoder(spec.value).encode(t) for t in texts], dtype=object)

    return df.select(*[f"`{c}`" for c in df.columns if c != out], encoded(df[text]).alias(out))


def token_digests(df: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, and SHA-256 of the ids (in decimal, a space between them) and of
    the text decoded from them.  For comparing encodings without storing them."""
    spec = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    source = df.select(df[key].alias("key"), df[text].alias("text"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(spec.value)
        for batch in batches:
            rows = []
            for t in batch["text"]:
                ids = bpe.encode(t)
                rows.append((len(ids), hashlib.sha256(" ".join(map(bpe.decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, key, batch["key"].to_numpy())
            yield out

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInPandas(digests, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoding and its decoding for every whole document."""
    return token_digests(documents(spark, tables_dir))
