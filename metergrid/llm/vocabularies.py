"""Merge tables read from the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from metergrid.llm.merges import Merges, Sorted, text_hash

WORD_END = "</w>"
SPACE = "▁"


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write every byte as one visible letter: letter to byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_word_bpe(path: str) -> Merges:
    """The merge table of a byte-level BPE file that marks the ends of words.

    Words are strings whose characters are their UTF-8 bytes.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, letters = model["vocab"], byte_letters()
    size = max(ids.values()) + 2
    rank, left, right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    pairs = {}
    for i, merge in enumerate(model["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        piece = ids[a + b]
        rank[piece], left[piece], right[piece] = i, ids[a], ids[b]
        pairs[ids[a] * size + ids[b]] = piece
    tables: tuple[dict[int, int], dict[int, int]] = ({}, {})
    longest = 1
    for piece, i in ids.items():
        letters_only = piece.removesuffix(WORD_END)
        ends = letters_only != piece
        if all(c in letters for c in letters_only) and (rank[i] >= 0 or len(letters_only) == 1):
            tables[ends][text_hash("".join(chr(letters[c]) for c in letters_only), ends)] = i
            longest = max(longest, len(letters_only))
    return Merges(rank, left, right, Sorted.of(pairs, np.int64), *(Sorted.of(t, np.uint64) for t in tables), longest)


@dataclass
class Pieces:
    """A SentencePiece BPE vocabulary: its merges, and what every id decodes to."""

    merges: Merges
    #: The UTF-8 bytes of every id; control pieces have none.
    content: list[bytes]
    #: The id of every single byte, for characters without a piece.
    byte_ids: list[int]


def read_sentencepiece(path: str) -> Pieces:
    """The merge table of a SentencePiece BPE model with byte fallback.

    Any two neighbours merge whose joined text is a piece, the best score
    first.  Texts are encoded in chunks that start at spaces and at line ends, which is
    exact because no piece holds a space after another character, or a line end.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = {x: i for i, x in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if any(SPACE in x.lstrip(SPACE) or "\n" in x for x in plain):
        raise ValueError(f"{path} has pieces that cross words")
    order = {s: k for k, s in enumerate(sorted({-model.get_score(i) for i in plain.values()}))}
    place = {x: order[-model.get_score(i)] for x, i in plain.items()}
    rank, left, right = np.full(size + 1, -1), np.full(size + 1, -1), np.full(size + 1, -1)
    pairs = {}
    for piece, i in plain.items():
        for k in range(1, len(piece)):
            if piece[:k] in plain and piece[k:] in plain:
                pairs[plain[piece[:k]] * (size + 1) + plain[piece[k:]]] = i
        parts = list(piece)
        while len(parts) > 2:
            joined = [place.get(a + b, size) for a, b in zip(parts, parts[1:], strict=False)]
            k = joined.index(min(joined))
            if joined[k] == size:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            rank[i], left[i], right[i] = place[piece], *(plain.get(x, size) for x in parts)
    reachable = {text_hash(x): i for x, i in plain.items() if len(x) == 1 or rank[i] >= 0}
    content = [bytes([int(x[1:-1], 16)]) if model.is_byte(i) else x.replace(SPACE, " ").encode() if x in plain else b"" for i, x in enumerate(names)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    merges = Merges(rank, left, right, Sorted.of(pairs, np.int64), Sorted.of(reachable, np.uint64), None, max(map(len, plain)))
    return Pieces(merges, content, byte_ids)
