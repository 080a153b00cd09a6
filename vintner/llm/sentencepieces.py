"""Byte-pair encoding with a SentencePiece model, a whole batch of words at a time.

No piece continues past the start of a run of spaces, so texts are cut there
and each distinct word of a batch is encoded once. All words are merged
together in rounds over flat arrays: look up every neighbouring pair, take the
best rank within each word, merge from the left, close the gaps. Words without
a pair left drop out, and the rounds end when none remains.

A round merges every place where a word's best pair occurs, unless the merged
piece could take part in a still better pair; then only the leftmost place is
merged. Either way the result is that of merging one pair at a time.

A long word without spaces (an encoded file, a text in a script that has none) is
also cut between any two characters that no piece holds side by side, since no
merge can cross there, and a long run of spaces after each of the longest pieces
of spaces. Otherwise each of their many merges could take a round.

Characters without a piece become their UTF-8 bytes. Models must be of the
BPE kind with byte fallback, a leading space and no other normalisation.

Defined results: null and empty texts have no ids and decode to an empty text.
Very long texts are encoded whole, as a slice of their own.
Repeated rows are encoded alike. Other columns are neither read nor returned.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.text_bytes import flat_bytes, map_batches, slices

SPACE = "▁"
LONG_WORD = 64  # bytes
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceTables:
    """A model's pieces as arrays, small enough to send to every task."""

    pair: np.ndarray  # sorted keys: left id * number of pieces + right id
    pair_merged: np.ndarray  # the merged piece of each key
    rank: np.ndarray  # of each piece; lower merges first
    alone: np.ndarray  # whether a piece never takes part in a better merge than its own
    character: np.ndarray  # piece of each code point, or -1
    touching: np.ndarray  # sorted pairs of code points that some piece holds side by side
    space_run: int  # the piece of so many spaces that long runs are made of, from the left; 0 if there is none
    byte: np.ndarray  # piece of each byte
    texts: list[bytes]  # what each piece decodes to
    spaced: np.ndarray  # whether a piece starts with the space that a text's first piece loses

    @classmethod
    def load(cls, model_path: str) -> PieceTables:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(a != SPACE == b for p in ids for a, b in zip(p, p[1:])):
            raise ValueError("the model has pieces that reach past the start of a space")
        scores = np.array([-model.get_score(i) for i in range(n)])
        rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)

        pairs = {}
        for piece, merged in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * n + right] = merged
        pair = np.array(sorted(pairs), np.int64)
        pair_merged = np.array([pairs[k] for k in pair.tolist()], np.int32)
        alone = np.ones(n, bool)
        for side in (pair // n, pair % n):
            alone[side[rank[pair_merged] <= rank[side]]] = False

        character = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                character[ord(piece)] = i
        character[ord(" ")] = character[ord(SPACE)]
        spelled = [p.replace(SPACE, " ") for p in ids]
        touching = np.unique([ord(a) << 21 | ord(b) for p in spelled for a, b in zip(p, p[1:])]).astype(np.int64)
        space_run = max((len(p) for p in ids if not p.strip(SPACE)), default=0)
        ends = [model.encode("a" + " " * n + "b")[1:] for n in range(1, 4 * space_run + 1)]
        full = ids.get(SPACE * space_run)
        if any(a[:1] != [full] or a[1:] != b for a, b in zip(ends[space_run:], ends)):
            space_run = 0
        byte = np.zeros(256, np.int32)
        texts = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for i in range(n):
            if model.is_byte(i):
                value = int(pieces[i][3:5], 16)
                byte[value], texts[i] = i, bytes([value])
            elif model.is_unknown(i):
                texts[i] = " ⁇ ".encode()
        spaced = np.array([p.startswith(SPACE) for p in pieces])
        return cls(pair, pair_merged, rank, alone, character, touching, space_run, byte, texts, spaced)

    def encode_words(self, flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of every word, word by word, and where each word's ids begin."""
        points = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), np.uint32)
        start = np.flatnonzero((flat & 0xC0) != 0x80)  # first byte of each character
        symbol = self.character[points]
        word = np.searchsorted(at, start, side="right") - 1
        done_start, done_symbol = [], []
        while len(symbol):
            merged, rank = self._neighbours(symbol, word)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == _NO_RANK
            done_start.append(start[over])
            done_symbol.append(symbol[over])
            place = self._places(merged, word, (rank == best) & ~over)
            symbol[place] = merged[place]
            stay = ~over
            stay[place + 1] = False
            symbol, word, start = symbol[stay], word[stay], start[stay]
        if not done_start:
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        start, symbol = np.concatenate(done_start), np.concatenate(done_symbol)
        order = np.argsort(start, kind="stable")
        return self._spell_unknown(flat, at, start[order], symbol[order])

    def _neighbours(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol, the piece it would merge into with the next one, and its rank."""
        merged = np.zeros(len(symbol), np.int32)
        rank = np.full(len(symbol), _NO_RANK, np.int32)
        near = np.flatnonzero((word[1:] == word[:-1]) & (symbol[1:] >= 0) & (symbol[:-1] >= 0))
        key = symbol[near].astype(np.int64) * len(self.texts) + symbol[near + 1]
        found = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        known = self.pair[found] == key
        near, found = near[known], found[known]
        merged[near] = self.pair_merged[found]
        rank[near] = self.rank[merged[near]]
        return merged, rank

    def _places(self, merged: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where to merge now: from the left, never overlapping, one place where order matters."""
        at = np.flatnonzero(best)
        if not len(at):
            return at
        new_run = np.concatenate(([True], np.diff(at) != 1))
        run_start = np.maximum.accumulate(np.where(new_run, at, 0))
        leftmost = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
        return at[leftmost | (self.alone[merged[at]] & ((at - run_start) % 2 == 0) & self._word_alone(merged, word, at))]

    def _word_alone(self, merged: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether every best pair of the word merges into a piece that is safe to merge at once."""
        unsafe = word[at[~self.alone[merged[at]]]]
        return ~np.isin(word[at], unsafe) if len(unsafe) else np.ones(len(at), bool)

    def _spell_unknown(
        self, flat: np.ndarray, at: np.ndarray, start: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes' pieces."""
        end = np.append(start[1:], len(flat))
        times = np.where(symbol < 0, end - start, 1)
        first = np.cumsum(times) - times
        ids, where = np.repeat(symbol, times), np.repeat(start, times)
        where += np.arange(len(ids)) - np.repeat(first, times)
        ids[ids < 0] = self.byte[flat[where[ids < 0]]]
        return ids, np.concatenate((first, [len(ids)]))[np.searchsorted(start, at)]

    def _cut_long_words(self, flat: np.ndarray, begins: np.ndarray) -> None:
        """Let a word begin wherever no merge can cross, within words longer than ``LONG_WORD``."""
        cut = np.flatnonzero(begins)
        sizes = np.diff(np.append(cut, len(flat)))
        if not (sizes > LONG_WORD).any():
            return
        points = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        start = np.flatnonzero((flat & 0xC0) != 0x80)
        inner = np.flatnonzero(np.repeat(sizes > LONG_WORD, sizes)[start] & ~begins[start])
        pairs = points[inner - 1] << 21 | points[inner]
        found = np.minimum(np.searchsorted(self.touching, pairs), len(self.touching) - 1)
        begins[start[inner[self.touching[found] != pairs]]] = True
        if self.space_run:
            place = np.arange(len(flat)) - np.repeat(cut, sizes)
            begins |= (flat == 32) & (place % self.space_run == 0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The piece ids of each text."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), SPACE, " ")
        lead = pc.if_else(pc.equal(texts, ""), "", " ")
        flat, at = flat_bytes(pc.binary_join_element_wise(lead, texts, ""))
        if not len(flat):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(at), np.int32)), pa.array([], pa.int32()))
        space = flat == 32
        begins = space & ~np.concatenate(([False], space[:-1]))
        begins[at[:-1][at[:-1] < len(flat)]] = True
        self._cut_long_words(flat, begins)
        cut = np.flatnonzero(begins)
        spans = np.append(cut, len(flat)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(cut), pa.py_buffer(spans), pa.py_buffer(flat)).dictionary_encode()
        ids, first = self.encode_words(*flat_bytes(words.dictionary))
        by_word = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
        spread = by_word.take(words.indices)
        bounds = np.asarray(spread.offsets)[np.searchsorted(cut, at)]
        return pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), spread.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        codecs.register_error("each-byte", _replace_byte)
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        flat = ids.flatten()
        pieces = pa.array(self.texts, pa.large_binary()).take(flat)
        _, offsets, data = pieces.buffers()
        at = np.frombuffer(offsets, np.int64)[: len(pieces) + 1][bounds] if len(pieces) else bounds * 0
        raw = memoryview(data or b"")
        first = np.append(flat.to_numpy(), 0)[bounds[:-1]]
        begin = at[:-1] + (self.spaced[first] & (lengths > 0))
        return pa.array([str(raw[a:b], "utf-8", "each-byte") for a, b in zip(begin.tolist(), at[1:].tolist())], pa.string())


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


def encode_texts(
    docs: DataFrame, tables: PieceTables, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """The id and ``token_ids`` of every document, on request also ``decoded``, the text that they spell."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = shared.value.encode(part.column("text"))
                found = pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "token_ids"])
                yield found.append_column("decoded", shared.value.decode(ids)) if with_decoded else found

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, token_ids array<int>" + (", decoded string" if with_decoded else "")
    return map_batches(rows, encode, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, tables: PieceTables) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that ``token_ids`` spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(tables)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", shared.value.decode(batch.column("token_ids")))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, decode, f"{types}, decoded string")
