"""Exact token counts of whole texts and of all their prefixes.

A text is normalised and cut into words as its tokenizer does.  Token counts
add up over words, so a running sum over word ends answers how many tokens any
prefix has; within a word the counts of its own prefixes continue the sum.
Where a text must be cut to fit a budget is read from the same sums, without
encoding anything again.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame

from metergrid.llm.merges import Merges
from metergrid.llm.texts import map_texts
from metergrid.llm.vocabularies import read_word_bpe

#: Words of the vocabulary's normalised texts: contractions, runs of letters, single digits, runs of other signs.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
BLANK = regex.compile(r"\p{White_Space}+")
#: Strings that are one token wherever they stand.
SPECIAL = regex.compile(r"<\|startoftext\|>|<\|endoftext\|>")
#: Words whose counts a task keeps; beyond it the table starts anew, which costs time and changes no result.
KEPT_WORDS = 1_000_000


def normalised(text: str) -> str:
    """The form that is cut into words: composed, lower case, with single spaces."""
    if not text.isascii():
        # Letters change case one by one, so a sigma at a word's end stays the ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return BLANK.sub(" ", text).lower()


def as_bytes(word: str) -> str:
    """The word as the vocabulary spells it, with one character for every UTF-8 byte."""
    return word if word.isascii() else word.encode().decode("latin-1")


@dataclass
class Counter:
    """Counts tokens by one merge table and remembers the words it has met."""

    merges: Merges
    known: dict[str, int] = field(default_factory=dict)

    def totals(self, texts: list[str]) -> list[int]:
        """The number of tokens of every text."""
        totals, cut = [], []
        for text in texts:
            parts = SPECIAL.split(text) if "<|" in text else [text]
            totals.append(len(parts) - 1)
            cut.append([as_bytes(w) for part in parts for w in WORD.findall(normalised(part))])
        words = set().union(*cut)
        if len(self.known) + len(words) > KEPT_WORDS:
            self.known.clear()
        self.known.update(self.merges.counts(words - self.known.keys()))
        known = self.known.__getitem__
        return [n + sum(map(known, ws)) for n, ws in zip(totals, cut, strict=True)]

    def cuts(self, texts: list[str], budget: int) -> list[int]:
        """Of every text, the length of the longest prefix within `budget` tokens.

        Texts are normalised, hold no special strings and have been counted.
        """
        done, last = [], []
        for text in texts:
            total, rest, word = 0, len(text), ""
            for m in WORD.finditer(text):
                count = self.known[as_bytes(m[0])]
                if total + count > budget:
                    rest, word = m.start(), m[0]
                    break
                total += count
            done.append((total, rest))
            last.append(word)
        inner = dict(self.merges.prefix_counts({as_bytes(w) for w in last if w}))
        for i, word in enumerate(last):
            if word:
                ends = np.cumsum([0, *(len(c.encode()) for c in word)])
                total, start = done[i]
                done[i] = total, start + int(np.nonzero(total + inner[as_bytes(word)][ends] <= budget)[0][-1])
        return [chars for _, chars in done]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit and fit_chars.

    `vocabulary` is the path of a word BPE file on the machine that plans the
    job; its merge table travels to the tasks.  Tokens are counted without begin and end
    tokens.  `fit_chars` is how many characters of the normalised text fit
    into `limit` tokens, null for texts that are within it or hold special
    strings.  Null texts count as empty: no bytes, no tokens.  Every row gives
    one row, so repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Counter(read_word_bpe(vocabulary)))

    def work(texts: list[str]) -> list:
        counter: Counter = shared.value
        totals = counter.totals(texts)
        long = [i for i, n in enumerate(totals) if n > limit and not SPECIAL.search(texts[i])]
        fits: list[int | None] = [None] * len(texts)
        for i, n in zip(long, counter.cuts([normalised(texts[i]) for i in long], limit), strict=True):
            fits[i] = n
        return [[len(t.encode()) for t in texts], totals, [n > limit for n in totals], fits]

    return map_texts(docs, work, "n_bytes long, n_tokens long, over_limit boolean, fit_chars long", id_col, text_col)
