"""Token ids of many texts at once, with each distinct piece of text encoded once.

A byte-level BPE tokenizer first cuts a text into words and then encodes every
word on its own. Texts are therefore cut where that tokenizer is sure to cut
as well, the distinct pieces are encoded, and the ids are put together again
by their piece numbers. The ids equal those of whole texts.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.batches import ranges

# White space in any sense, twice in a row: there the tokenizer's cuts depend on what follows.
TWO_BLANKS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"
BEFORE_BLANK = re.compile(r"(?<=\S)(?= )")
# A piece that a line feed before and after it leaves unchanged.
PLAIN = r"^ ?[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+$"
GROUP = 512
CUT = "\x00"
MOST_PIECES = 700_000
#: Bytes of text to encode at a time: a task holds some forty times as much in arrays.
ENCODED_BYTES = 4 << 20


class PieceEncoder:
    """Encodes texts with the tokenizer of a ``tokenizers`` JSON file.

    Special tokens are not added, but those written out in a text are
    recognised. Tokenizers other than byte-level BPE without normalizer, and
    those with tokens that take in white space, are given whole texts. The
    first ``MOST_PIECES`` distinct pieces, which include the common words, are
    remembered from one call to the next.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        words = kind.get("pre_tokenizer") or {}
        whole = any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(rf"[\s{CUT}]", t["content"])
            for t in kind.get("added_tokens") or []
        )
        self.cuttable = (
            not whole and
            words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
            and kind.get("normalizer") is None and kind.get("post_processor") is None
        )
        self.known = pa.array([], pa.string())
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in order, and how many each text has."""
        if not self.cuttable:
            return texts, np.ones(len(texts), np.int64)
        hard = pc.or_(pc.match_substring_regex(texts, TWO_BLANKS), pc.match_substring(texts, CUT))
        easy = pc.replace_substring(pc.if_else(hard, "", texts), " ", f"{CUT} ")
        pieces = pc.split_pattern(pc.replace_substring(easy, "\n", f"{CUT}\n{CUT}"), CUT)
        if pc.any(hard).as_py():
            pieces = _replaced(pieces, hard, [BEFORE_BLANK.split(t) for t in texts.filter(hard).to_pylist()])
        return pieces.flatten(), pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order, ids, id counts) of pieces: ids and counts follow the order given.

        Most pieces are encoded many at a time, parted by line feeds. Such a
        line feed is a token of its own and no other piece of the group has one.
        """
        plain = np.zeros(len(pieces), bool)
        if self.cuttable:
            plain = pc.match_substring_regex(pieces, PLAIN).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        ids, lengths = self._encode(pieces.filter(pa.array(~plain)).to_pylist())
        if not plain.any():
            return order, ids, lengths
        parting = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        texts = pieces.filter(pa.array(plain)).to_pylist()
        found, _ = self._encode(["\n".join([*texts[a : a + GROUP], ""]) for a in range(0, len(texts), GROUP)])
        between = np.diff(np.flatnonzero(found == parting), prepend=-1) - 1
        return order, np.concatenate([found[found != parting], ids]), np.concatenate([between, lengths])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has; nulls count as empty."""
        pieces, per_text = self._pieces(pc.fill_null(texts, ""))
        if not len(pieces):
            return np.zeros(0, np.uint32), per_text
        coded = pieces.dictionary_encode()
        # Numbers of known pieces; the others come out as -1.
        rank = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(rank < 0)
        pieces = coded.dictionary.take(pa.array(new))
        order, new_ids, new_lengths = self._encode_pieces(pieces)
        rank[new[order]] = np.arange(len(self.known), len(self.known) + len(new))
        ids, lengths = np.concatenate([self.ids, new_ids]), np.concatenate([self.lengths, new_lengths])
        if self.cuttable and len(lengths) <= MOST_PIECES:
            self.known = pa.concat_arrays([self.known, pieces.take(pa.array(order))])
            self.ids, self.lengths = ids, lengths

        codes = rank[coded.indices.to_numpy(zero_copy_only=False)]
        counts = lengths[codes]
        total, ends = np.concatenate([[0], np.cumsum(counts)]), np.cumsum(per_text)
        return ids[ranges((np.cumsum(lengths) - lengths)[codes], counts)], total[ends] - total[ends - per_text]

    def byte_lengths(self) -> np.ndarray:
        """How many bytes of text each id of a byte-level tokenizer stands for."""
        size = self.tokenizer.get_vocab_size()
        sizes = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(size)], np.int64)
        # Added tokens are kept as plain text, the others with one character a byte.
        for k, token in self.tokenizer.get_added_tokens_decoder().items():
            sizes[k] = len(token.content.encode())
        return sizes


def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, kept from task to task within one worker process."""
    # Functions arrive anew with every task, so what should last is hung on a module that stays loaded.
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_piece_encoders", {})
    if path not in kept:
        kept[path] = PieceEncoder(path)
    return kept[path]


def _replaced(lists: pa.Array, mask: pa.Array, values: list[list[str]]) -> pa.Array:
    """``lists`` with the masked entries taken from ``values`` in order."""
    every = pa.concat_arrays([lists, pa.array(values, lists.type)])
    hit = mask.to_numpy(zero_copy_only=False)
    place = np.where(hit, len(lists) + np.cumsum(hit) - 1, np.arange(len(lists)))
    return every.take(pa.array(place))
