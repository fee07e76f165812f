"""SentencePiece encoding and decoding of whole texts, many words at a time."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metergrid.llm.texts import map_texts
from metergrid.llm.vocabularies import SPACE, Pieces, read_sentencepiece

#: Chunks whose pieces never merge with what follows: spaces with the word after them, and line ends.
CHUNK = re.compile(r" +[^ \n]*|[^ \n]+|\n")
#: Chunks whose ids a task keeps; beyond it the table starts anew, which costs time and changes no result.
KEPT_CHUNKS = 600_000


@dataclass
class Codec:
    """Encodes and decodes by one vocabulary and remembers the chunks it has met."""

    pieces: Pieces
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def _learn(self, chunks: set[str]) -> None:
        merges = self.pieces.merges
        spelled = {c.replace(" ", SPACE): c for c in chunks}
        for chunk, ids in merges.encode(spelled):
            if merges.unknown in ids:
                ids = self._with_bytes(chunk, ids)
            self.known[spelled[chunk]] = np.array(ids, np.int32)

    def _with_bytes(self, chunk: str, ids: list[int]) -> list[int]:
        """The ids with every character that has no piece written as its bytes."""
        out, at = [], 0
        for i in ids:
            if i == self.pieces.merges.unknown:
                out += [self.pieces.byte_ids[b] for b in chunk[at].encode()]
                at += 1
            else:
                out.append(i)
                at += len(self.pieces.content[i].decode())
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids end."""
        cut = [CHUNK.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        chunks = set().union(*cut)
        if len(self.known) + len(chunks) > KEPT_CHUNKS:
            self.known.clear()
        self._learn(chunks - self.known.keys())
        found = list(map(self.known.__getitem__, chain.from_iterable(cut)))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, cut)])]
        return np.concatenate([np.zeros(0, np.int32), *found]), ends

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.pieces.content.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


def encode_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, ids (its pieces), n_tokens and exact (whether decoding gives the text back).

    `vocabulary` is the path of a SentencePiece BPE model on the machine that
    plans the job; its tables travel to the tasks.  No begin or end pieces are
    added.  Null and empty texts have no pieces.  A text that holds the sign
    which stands for a space in the vocabulary decodes with a space there.
    Every row gives one row, so repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(read_sentencepiece(vocabulary)))

    def work(texts: list[str]) -> list:
        codec: Codec = shared.value
        ids, ends = codec.encode(texts)
        exact = [codec.decode(ids[a:b].tolist()) == t for a, b, t in zip(ends, ends[1:], texts, strict=False)]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
        return [lists, np.diff(ends), exact]

    return map_texts(docs, work, "ids array<int>, n_tokens long, exact boolean", id_col, text_col)


def decode_pieces(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row of encoded documents: doc_id and text.  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Codec(read_sentencepiece(vocabulary)))
    return map_texts(encoded, lambda lists: [[shared.value.decode(x) for x in lists]], "text string", id_col, ids_col)
