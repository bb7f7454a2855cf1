"""Sampled segmentations of text into SentencePiece pieces, and back to text.

All ways of cutting a text into pieces form a lattice.  With Gumbel noise on
their log-probabilities, the k best segmentations are a sample of k without
replacement.  They are found by a perturbed A* search: a set of segmentations
that agree up to some piece and differ there has a known total probability, so
the noise of its best member can be drawn without looking inside; the search
always opens the set that promises most.

Pieces never reach over the start of a word.  The lattice is therefore worked
out once for each distinct word of a block of texts, for all words at once.
Noise depends on the row's key alone, so any task gives the same result.
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.text import hash_runs, mix, text_blocks

SPACE = 0x2581  # stands for a space in pieces
BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
# No noise is greater than this, because uniform numbers have 52 bits.
_MOST_NOISE = 36.8


@dataclass(frozen=True)
class Pieces:
    """The vocabulary as sorted hashes, with ids and log-probabilities.

    ``slots`` has the place of the first hash for each value of its leading bits, or
    -1, and ``crowd`` is the greatest number of hashes that share these bits.
    """

    keys: np.ndarray
    ids: np.ndarray
    log_probs: np.ndarray
    slots: np.ndarray
    crowd: int
    byte_ids: np.ndarray
    byte_log_prob: float
    longest: int
    texts: list[bytes]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids and log-probabilities."""
        at = self.slots[keys >> np.uint64(64 - _SLOT_BITS)]
        which = np.flatnonzero(at >= 0)
        at, keys = at[which], keys[which]
        for _ in range(self.crowd - 1):
            at += (self.keys[at] < keys) & (at < len(self.keys) - 1)
        same = np.flatnonzero(self.keys[at] == keys)
        at = at[same]
        return which[same], self.ids[at], self.log_probs[at]


def _piece_hash(mixed: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """Hash of a run that one more character now begins; built from its end."""
    return before + mixed * np.uint64(pow(int(_BASE), length, 1 << 64))


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model.

    Merge-based models store ranks, not probabilities; there a piece gets the
    probability that Zipf's law gives its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in usual])
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    log_probs = -np.log(ranks + 2.0) if len(scores) and scores.min() <= -len(scores) / 2 else scores
    log_probs = log_probs - np.log(np.exp(log_probs).sum())
    keys = []
    for i in usual:
        key = np.zeros(1, dtype=np.uint64)
        for length, c in enumerate(reversed(model.id_to_piece(i))):
            key = _piece_hash(mix(np.array([ord(c)], dtype=np.uint64)), key, length)
        keys.append(key[0])
    keys = np.array(keys, dtype=np.uint64)
    order = np.argsort(keys)
    leading = keys[order] >> np.uint64(64 - _SLOT_BITS)
    shared, first, count = np.unique(leading, return_index=True, return_counts=True)
    slots = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
    slots[shared] = first
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
    texts = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace(chr(SPACE), " ").encode() for i in range(size)]
    return Pieces(keys[order], np.array(usual, dtype=np.int32)[order], log_probs[order], slots, int(count.max(initial=1)), byte_ids, -float(np.log(size)) - 4,
                  max((len(model.id_to_piece(i)) for i in usual), default=1), texts)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from random bits."""
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


class _Lattice:
    """The words of a block of texts, and the chance of each piece to be cut off.

    A node is a character of a distinct word, as the end of a piece; cutting
    goes from the word's end to its start.  Nodes are numbered by their place in
    the word, then by word, longest words first, so that the nodes of one place lie
    together.  The edges of a node are the pieces that can end there, shortest first.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pieces: Pieces):
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
        at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        filled = np.flatnonzero(np.diff(at))
        source = np.insert(codes, at[filled], ord(" "))  # every text that isn't empty begins with a space
        at = at + np.concatenate(([0], np.cumsum(np.diff(at) > 0)))
        codes = np.where(source == ord(" "), SPACE, np.where(source == SPACE, 0, source)).astype(np.uint32)
        begins = codes == SPACE
        begins[1:] &= codes[:-1] != SPACE
        begins[at[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(codes)))
        #: Words by text, as in offsets.
        self.words_at = np.searchsorted(starts, at)
        _, first, word = np.unique(hash_runs(mix(source.astype(np.uint64)), starts) + lengths.astype(np.uint64), return_index=True, return_inverse=True)
        by_length = np.argsort(-lengths[first], kind="stable")
        place_of = np.empty_like(by_length)
        place_of[by_length] = np.arange(len(by_length))
        word, starts, lengths = place_of[word], starts[first[by_length]], lengths[first[by_length]]
        reach = int(lengths[0]) if len(lengths) else 0
        counts = np.searchsorted(-lengths, -np.arange(reach), side="left")  # words that are longer than each place
        self.offset = np.concatenate(([0], np.cumsum(counts)))
        #: For each word of the texts, the node at its end.
        self.last = self.offset[lengths - 1][word] + word if len(word) else word
        # The distinct words one after another, and each character's word, place and node.
        column = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(column)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        position = starts[column] + place
        self._find_edges(codes[position], source[position], place, column, pieces)
        self._weigh()

    def _find_edges(self, codes: np.ndarray, source: np.ndarray, place: np.ndarray, column: np.ndarray, pieces: Pieces) -> None:
        nodes, mixed = len(place), mix(codes.astype(np.uint64))
        node_of = self.offset[place] + column
        inside, key, found = np.arange(nodes), np.zeros(nodes, dtype=np.uint64), []
        for length in range(min(pieces.longest, len(self.offset) - 1)):
            if length:
                longer = np.flatnonzero(place[inside] >= length)
                inside, key = inside[longer], key[longer]
            key = _piece_hash(mixed[inside - length], key, length)
            which, ids, log_probs = pieces.find(key)
            at = inside[which]
            rest = self.offset[place[at] - length - 1] + column[at]
            found.append((node_of[at], ids, log_probs, np.where(place[at] > length, rest, nodes)))
            if length == 0:  # characters without a piece are written as bytes
                alone = np.ones(nodes, dtype=bool)
                alone[at] = False
                at = np.flatnonzero(alone)
                c = source[at]
                rest = self.offset[place[at] - 1] + column[at]
                found.append((node_of[at], np.where(c < 128, pieces.byte_ids[np.minimum(c, 127)], -1 - c.astype(np.int64)),
                              pieces.byte_log_prob * (1.0 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)), np.where(place[at] > 0, rest, nodes)))
        count = np.zeros(nodes, dtype=np.int64)
        for node, *_ in found:
            count[node] += 1
        #: Where each node's edges begin.
        self.first = np.concatenate(([0], np.cumsum(count)))
        edges, free = int(self.first[-1]), self.first[:-1].copy()
        #: Piece of each edge, or -1 less the character that is written as bytes; the node that remains, or the number of nodes at the word's start.
        self.ids, self.log, self.rest = np.empty(edges, dtype=np.int64), np.empty(edges), np.empty(edges, dtype=np.int64)
        for node, ids, log_probs, rest in found:
            at = free[node]
            self.ids[at], self.log[at], self.rest[at] = ids, log_probs, rest
            free[node] += 1
        self.node = np.repeat(np.arange(nodes), count)

    def _weigh(self) -> None:
        """Turn log-probabilities of pieces into those of cutting them off, given what remains."""
        total, self.chance = np.zeros(len(self.first)), np.empty(len(self.log))
        for first, end in zip(self.offset[:-1], self.offset[1:], strict=True):
            own = slice(self.first[first], self.first[end])
            starts, node = self.first[first:end] - self.first[first], self.node[own] - first
            log = self.log[own] + total[self.rest[own]]
            highest = np.maximum.reduceat(log, starts)
            share = np.exp(log - highest[node])
            whole = np.add.reduceat(share, starts)
            total[first:end] = highest + np.log(whole)
            self.log[own], self.chance[own] = log - total[first:end][node], share / whole[node]
        self.sums, count = self.chance.copy(), np.diff(self.first)
        for k in range(1, int(count.max(initial=0))):
            at = self.first[:-1][count > k] + k
            self.sums[at] += self.sums[at - 1]

    def draw(self, last: np.ndarray, keys: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut words, given by the nodes at their ends, at random: edges by word, from
        its end to its start, and where each word's begin."""
        words, node, found = np.arange(len(last)), last, []
        count = np.zeros(len(words), dtype=np.int64)
        while len(words):
            bits = mix(keys[words] + np.uint64(len(found)), turn)
            edge, stop, u = self.first[node], self.first[node + 1] - 1, _uniform(bits)
            more = np.flatnonzero((self.sums[edge] <= u) & (edge < stop))
            while len(more):
                edge[more] += 1
                more = more[(self.sums[edge[more]] <= u[more]) & (edge[more] < stop[more])]
            found.append((words, edge))
            count[words] += 1
            node = self.rest[edge]
            going = np.flatnonzero(node < len(self.first) - 1)
            words, node = words[going], node[going]
        begin = np.concatenate(([0], np.cumsum(count)))
        edges = np.empty(begin[-1], dtype=np.int64)
        for step, (words, edge) in enumerate(found):
            edges[begin[words] + step] = edge
        return edges, begin


def _promises(lattice: _Lattice, edges: np.ndarray, before: np.ndarray, left: float, key: int, turn: int, wanted: int) -> np.ndarray:
    """Noisy log-probabilities of the sets that first differ at each of the edges, up to where the ``wanted`` best are certain.

    ``before`` has the log-probability of what precedes each edge.  It only falls, so
    sets further on can't win once it lies more than the greatest noise below.
    ``left`` is the probability of another piece at the first edge.
    """
    found, end, step = np.zeros(0), 0, 64
    while end < len(edges):
        if end >= wanted and np.partition(found, end - wanted)[end - wanted] > before[end] + _MOST_NOISE:
            break
        part = slice(end, end + step)
        others = 1 - lattice.chance[edges[part]]
        if end == 0:
            others[0] = left
        noise = -np.log(-np.log(_uniform(mix(np.uint64(key) + np.arange(end, end + len(others), dtype=np.uint64), 1000 + turn))))
        others = np.log(others, out=np.full(len(others), -np.inf), where=others > 1e-15)
        found = np.concatenate((found, before[part] + others + noise))
        end, step = len(found), 2 * step
    return found


def _search(lattice: _Lattice, words: int, key: int, k: int) -> Generator[int, np.ndarray, tuple[list, float]]:
    """The k best perturbed segmentations of a text of some words, as (score,
    log-probability, edges), and the score of the next one.

    For each segmentation it yields the first word to cut anew, and is sent the edges
    drawn for the words from there on.

    A segmentation opens the set that it was found in.  What remains of the set are
    segmentations that first differ from it at some piece; the noise of the best
    one for each such piece is at most the opened one's.
    """
    noise = random.Random(key)
    edges = yield 0
    score, free, without = -math.log(-math.log(noise.random() or 0.5)), 0, ()
    left = 1 - float(lattice.chance[edges[0]]) if len(edges) else 0.0
    heap: list = []
    found: list = []
    while True:
        logs = lattice.log[edges]
        sums = np.cumsum(logs)
        found.append((score, float(sums[-1]) if len(sums) else 0.0, edges))
        wanted = k + 1 - len(found)
        promise = _promises(lattice, edges[free:], (sums - logs)[free:], left, key, len(found), wanted)
        for i in np.argpartition(-promise, wanted - 1)[:wanted] if wanted < len(promise) else range(len(promise)):
            if promise[i] > -np.inf:
                best = -float(np.logaddexp(-score, -promise[i]))
                heapq.heappush(heap, (-best, len(found), int(i) + free, edges, (*(without if i == 0 else ()), int(edges[free + i]))))
        if not heap:
            return found, -np.inf
        if len(found) == k:
            return found, -heap[0][0]
        score, _, free, edges, without = heapq.heappop(heap)
        score = -score
        # Another cut at that piece, the rest of its word drawn anew, and later words as drawn for this turn.
        node, new, banned = int(lattice.node[edges[free]]), [], without
        while node < len(lattice.first) - 1:
            first = int(lattice.first[node])
            chances = lattice.chance[first : int(lattice.first[node + 1])].tolist()
            for edge in banned:
                chances[edge - first] = 0.0
            cut = noise.choices(range(len(chances)), chances)[0]
            if not new:
                left = sum(chances[:cut]) + sum(chances[cut + 1 :])
            new.append(first + cut)
            node, banned = int(lattice.rest[first + cut]), ()
        # Pieces of earlier words are as they were, so the count of words begun tells which word this is.
        word = int((lattice.rest[edges[:free]] == len(lattice.first) - 1).sum())
        edges = np.concatenate((edges[:free], new, (yield word + 1))).astype(np.int64)


def _search_all(lattice: _Lattice, seeds: np.ndarray, k: int) -> list[tuple[list, float]]:
    """What ``_search`` finds for each text; words are drawn for all texts at once."""
    counts = np.diff(lattice.words_at)
    searches = [_search(lattice, int(words), int(seed), k) for words, seed in zip(counts, seeds, strict=True)]
    found: list = [None] * len(searches)
    waiting, wanted, turn = np.arange(len(searches)), np.array([next(search) for search in searches], dtype=np.int64), 0
    while len(waiting):
        left = counts[waiting] - wanted
        bounds = np.concatenate(([0], np.cumsum(left)))
        own = np.arange(bounds[-1]) + np.repeat(wanted - bounds[:-1], left)  # place of each word in its text
        keys = mix(np.repeat(seeds[waiting], left) + np.uint64(64) * own.astype(np.uint64))
        edges, begin = lattice.draw(lattice.last[own + np.repeat(lattice.words_at[waiting], left)], keys, turn)
        begin, going = begin[bounds], []
        for i, first, end in zip(waiting.tolist(), begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            try:
                going.append((i, searches[i].send(edges[first:end])))
            except StopIteration as done:
                found[i] = done.value
        waiting, wanted = np.array(going, dtype=np.int64).reshape(-1, 2).T
        turn += 1
    return found


def _ids(lattice: _Lattice, pieces: Pieces, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids in the order of the text, for many segmentations in a row, and how many each edge has."""
    ends = np.flatnonzero(lattice.rest[edges] == len(lattice.first) - 1) + 1
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    order = np.repeat(starts + ends - 1, ends - starts) - np.arange(len(edges))
    ids = lattice.ids[edges[order]]
    letters = -1 - ids[ids < 0]
    count = np.ones(len(ids), dtype=np.int64)
    count[ids < 0] += (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF)
    out = np.repeat(ids, count)
    out[out < 0] = pieces.byte_ids[np.frombuffer("".join(map(chr, letters.tolist())).encode("utf-8", "replace"), dtype=np.uint8)]
    return out, count


def sample_segmentations(docs: DataFrame, pieces: Pieces, draws: int = 2) -> DataFrame:
    """``draws`` distinct segmentations of every text of ``docs`` (doc_id, text).

    Returns one row for each: doc_id, draw (from 1, by perturbed score), pieces
    (ids), log_prob (natural logarithm, given the text) and inclusion, the
    probability that a sample with this cutoff includes it.  Dividing by
    ``inclusion`` corrects sums over the sample.

    A text with fewer segmentations has fewer rows.  A null or empty text has
    one, without pieces.  Rows with equal doc_id and text get equal draws.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for first, end, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                lattice = _Lattice(data, offsets, sent.value)
                rows, paths = [], []
                for i, (found, cutoff) in enumerate(_search_all(lattice, seeds[first:end], draws)):
                    for turn, (_, log_prob, edges) in enumerate(found):
                        rows.append((first + i, turn + 1, log_prob, -np.expm1(-np.exp(min(log_prob - cutoff, 700.0)))))
                        paths.append(edges)
                at, turn_numbers, log_probs, inclusion = zip(*rows)
                ids, count = _ids(lattice, sent.value, np.concatenate(paths))
                bounds = np.concatenate(([0], np.cumsum(count)))[np.cumsum([0, *map(len, paths)])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), pa.array(turn_numbers, pa.int32()), lists, pa.array(log_probs, pa.float64()), pa.array(inclusion, pa.float64())],
                    ["doc_id", "draw", "pieces", "log_prob", "inclusion"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit("pieces")).alias("seed")).mapInArrow(
        run, "doc_id bigint, draw int, pieces array<int>, log_prob double, inclusion double")


def decode_pieces(segmented: DataFrame, pieces: Pieces) -> DataFrame:
    """``segmented`` with a column ``text`` after the others, decoded from ``pieces``.

    A null list gives a null text.
    """
    sent = segmented.sparkSession.sparkContext.broadcast(pieces.texts)
    rows = segmented.drop("text").select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else b"".join(map(sent.value.__getitem__, ids))[1:].decode("utf-8", "replace")
                     for ids in batch.column("row").field("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")


def default_pieces(model_file: str | None = None) -> Pieces:
    """The given model, or ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR."""
    return load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sample_segmentations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every text of ``documents``."""
    return sample_segmentations(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_pieces())
