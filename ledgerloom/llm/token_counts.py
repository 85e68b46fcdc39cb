"""Token counts under a unigram model, by dynamic programming over a trie.

A text is cut before its white space; the distinct parts of a task are inserted in a
trie together. The best segmentation of a prefix depends on the prefix alone, so its
score is computed once for all parts that share it, level by level, and the number of
pieces is read off where a part ends. The vocabulary is a trie too, and only pieces that
the text spells are followed in it. Long parts are first cut wherever no piece can lie
across, which leaves the best segmentation as it is.

The vocabulary is a file of byte pieces in rank order. A piece's log-probability comes
from its rank by Zipf's law, so nothing is trained.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.storage import map_texts
from ledgerloom.llm.text import ASCII_SPACE, buffers, slices, span_hashes

# Last UTF-8 bytes of the non-ASCII white-space characters. A text isn't cut after one
# of them: white space must stay together.
_SPACE_TAILS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]

_MICRO = 1_000_000
_NO_PIECE = np.iinfo(np.int64).min
# Parts with more bytes than this are cut further; that many places are looked at together.
_LONG = 48
_STRETCH = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the parts that can be encoded alone, and the rows' offsets into them."""
    space = np.zeros(256, bool)
    space[list(ASCII_SPACE)] = True
    joined = space.copy()
    joined[_SPACE_TAILS] = True
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[data[1:]] & ~joined[data[:-1]]
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank a line), most common first."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    return [base64.b64decode(piece) for piece, _ in sorted(ranked, key=lambda r: int(r[1]))]


@dataclass(frozen=True)
class PieceTrie:
    """The vocabulary as a trie: ``edges`` (node * 256 + byte, sorted) lead to ``targets``;
    ``scores`` holds the log-probability in micro-nats of the piece that ends in a node."""

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    def follow(self, nodes: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``nodes`` have an edge for their byte, and where these edges lead."""
        wanted = nodes * 256 + byte
        place = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        found = np.flatnonzero(self.edges[place] == wanted)
        return found, self.targets[place[found]]


def piece_trie(pieces: list[bytes]) -> PieceTrie:
    """The trie of pieces given most common first."""
    edges: dict[int, int] = {}
    ends = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        ends.append(node)
    score = -np.log(np.arange(len(pieces)) + 2.7)
    scores = np.full(len(edges) + 1, _NO_PIECE)
    scores[ends] = np.rint(_MICRO * (score - np.log(np.exp(score).sum()))).astype(np.int64)
    keys = np.fromiter(edges, np.int64, len(edges))
    order = np.argsort(keys)
    return PieceTrie(keys[order], np.fromiter(edges.values(), np.int64, len(edges))[order], scores)


def free_cuts(text: np.ndarray, ends: np.ndarray, trie: PieceTrie) -> np.ndarray:
    """Places that no piece lies across, by the end of the part that each byte is in: the
    starts of stretches whose best segmentations don't depend on each other."""
    reach = np.arange(1, len(text) + 1)
    for low in range(0, len(text), _STRETCH):
        at = np.arange(low, min(low + _STRETCH, len(text)))
        begin, node = at, np.zeros(len(at), np.int64)
        while len(at):
            found, node = trie.follow(node, text[at])
            begin, at = begin[found], at[found] + 1
            whole = trie.scores[node] != _NO_PIECE
            reach[begin[whole]] = at[whole]
            inside = at < ends[begin]
            begin, at, node = begin[inside], at[inside], node[inside]
    return np.flatnonzero(np.append(0, np.maximum.accumulate(reach)[:-1]) <= np.arange(len(text)))


def count_pieces(parts: list[bytes], trie: PieceTrie) -> np.ndarray:
    """Pieces in the best segmentation of each part (ties: fewest pieces). Every single
    byte must be a piece."""
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    long = np.flatnonzero(size > _LONG)
    if not len(long):
        return _count_short(parts, size, trie)
    joined = b"".join(parts[i] for i in long)
    ends = np.cumsum(size[long])
    cuts = free_cuts(np.frombuffer(joined, np.uint8), np.repeat(ends, size[long]), trie)
    known: dict[bytes, int] = {}
    which = [known.setdefault(joined[a:b], len(known)) for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(joined)])]
    short = np.flatnonzero(size <= _LONG)
    distinct = [parts[i] for i in short] + list(known)
    found = _count_short(distinct, np.fromiter(map(len, distinct), np.int64, len(distinct)), trie)
    result = np.zeros(len(parts), np.int64)
    result[short] = found[: len(short)]
    result[long] = np.add.reduceat(found[len(short) :][which], np.searchsorted(cuts, ends - size[long]))
    return result


def _count_short(parts: list[bytes], size: np.ndarray, trie: PieceTrie) -> np.ndarray:
    text = np.frombuffer(b"".join(parts), np.uint8)
    start = np.cumsum(size) - size
    result = np.zeros(len(parts), np.int64)
    order = np.argsort(-size, kind="stable")
    alive = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
    branch_of = np.zeros(len(parts), np.int64)
    # Best score and pieces of each branch of the last level, and the unfinished pieces that
    # run through it, by branch: their node in the vocabulary, and score and pieces before them.
    best, pieces = np.zeros(1, np.int64), np.zeros(1, np.int64)
    owner, open_node, open_score, open_pieces = (np.zeros(0, np.int64) for _ in range(4))
    for depth, n in enumerate(alive.tolist(), 1):
        held = order[:n]
        branch, branch_of[held] = np.unique(branch_of[held] * 256 + text[start[held] + depth - 1], return_inverse=True)
        parent, byte = branch >> 8, branch & 255
        # Every branch takes over its parent's unfinished pieces; one more begins here.
        first = np.searchsorted(owner, parent)
        taken = np.searchsorted(owner, parent, "right") - first
        child = np.repeat(np.arange(len(branch)), taken + 1)
        base = np.cumsum(taken + 1) - taken - 1
        from_open = np.arange(len(child)) - base[child] + first[child]
        new = base + taken
        node, score, count = (np.append(a, 0)[np.minimum(from_open, len(a))] for a in (open_node, open_score, open_pieces))
        node[new], score[new], count[new] = 0, best[parent], pieces[parent]
        kept, node = trie.follow(node, byte[child])
        owner, open_node, open_score, open_pieces = child[kept], node, score[kept], count[kept]
        whole = np.flatnonzero(trie.scores[node] != _NO_PIECE)
        total, count, of = open_score[whole] + trie.scores[node[whole]], open_pieces[whole] + 1, owner[whole]
        # Each branch has a whole piece at least: its last byte.
        groups = np.searchsorted(of, np.arange(len(branch)))
        best = np.maximum.reduceat(total, groups)
        pieces = np.minimum.reduceat(np.where(total == best[of], count, np.iinfo(np.int64).max), groups)
        done = held[size[held] == depth]
        result[done] = pieces[branch_of[done]]
    return result


def count_tokens(documents: DataFrame, vocabulary: str, carry: list[str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", max_known: int = 1_000_000) -> DataFrame:
    """Tokens of every document: ``document`` (a struct of the columns in ``carry``, the
    id alone by default) and ``n_tokens``.

    ``vocabulary`` is a rank file that the driver can read. Counts of up to
    ``max_known`` parts are kept for later texts of a task. A null or empty text has no
    tokens; repeated rows are counted alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(piece_trie(read_pieces(vocabulary)))

    def run(batches):
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = buffers(part.column("text"))
                starts, rows = stretches(data, offsets)
                ends = np.append(starts[1:], len(data)) if len(starts) else starts
                keys, first, which = np.unique(
                    span_hashes(data.astype(np.uint16) + np.uint16(1), starts, ends), return_index=True, return_inverse=True
                )
                if len(known) + len(keys) > max_known:
                    known, counts = known[:0], counts[:0]
                new = np.flatnonzero(~np.isin(keys, known, assume_unique=True))
                text = data.tobytes()
                found = count_pieces([text[starts[i] : ends[i]] for i in first[new]], shared.value)
                place = np.searchsorted(known, keys[new])
                known, counts = np.insert(known, place, keys[new]), np.insert(counts, place, found)
                sums = np.append(0, np.cumsum(counts[np.searchsorted(known, keys)][which]))
                yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(np.diff(sums[rows]))], ["document", "n_tokens"])

    return map_texts(documents, run, "n_tokens long", carry or [id_col], text_col)
