"""SentencePiece encoding with the best N segmentations, and decoding.

All segmentations come from one search: a text's possible pieces form a lattice between its
characters. A forward Viterbi pass finds the best way to every place. A backward A-star search then
starts at the end of the text and extends the most promising partial segmentation, so complete
segmentations come out in order of their cost. Characters that no piece covers are spelled in byte
pieces.

A BPE model has no scores to add up, only the order of its merges. Two neighbouring pieces fit if
the merges leave their joined text as these two. Exactly one way through the lattice has only fitting
pieces: the model's encoding. So a pair that doesn't fit costs more than all pieces together, and the
encoding comes first. Among further segmentations, fewer pieces are better, and earlier merges
decide between equally many. In a unigram model, all pieces fit and their scores decide.

No piece of the vocabulary reaches from one word into the next, or from letters to other
characters, so these runs ("words" below) are searched apart and remembered, new ones of many texts
side by side in arrays, and a text's N best segmentations are put together from the words whose
second choice costs least. A text is given
as its best pieces and, for each further segmentation, the words that change.

Defined cases: a null text is empty and has no pieces; equal scores come in
a fixed order; text in which U+2581 stands for itself decodes to a space there, as in the format.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# spaces with the letters, or with the other characters, that follow them
CHUNK = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+")
LETTER = re.compile(f"[{LETTERS}]")
WORDS = 400_000  # words whose segmentations one Python worker remembers
TEXTS = 500  # texts whose segmentations it passes on together
CHARACTERS = 200_000  # about as many are searched at once
PAIRS = 500_000  # pairs of pieces of which it remembers whether they fit
MISSING = object()
UNKNOWN = 10.0  # how much worse than the worst piece a character without piece scores
MISFIT = 1e12  # cost of two neighbouring pieces that the merges would not leave like this
Segmentation = tuple[float, tuple[int, ...]]
Edge = tuple[int, int, float]  # the place at its other end, the piece, its score
PAIR = 1 << 22  # a pair of pieces is the first times this plus the second


class Fits(dict):
    """Whether two neighbouring pieces fit, by their pair; found when first asked."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def __missing__(self, pair: int) -> bool:
        return self.learn([pair])[0]

    def learn(self, pairs: list[int]) -> list[bool]:
        """Let the model encode the joined texts of new pairs, all in one call."""
        pieces, both = self.pieces, [divmod(pair, PAIR) for pair in pairs]
        if pieces.merges:
            known = [max(pair) < pieces.size for pair in both]
            texts = [pieces.texts[a] + pieces.texts[b] for (a, b), k in zip(both, known) if k]
            encoded = iter(pieces.encode_all(texts))
            found = [not k or next(encoded) == [*pair] for pair, k in zip(both, known)]
        else:
            found = [True] * len(pairs)
        if len(self) + len(pairs) > PAIRS:
            self.clear()
        self.update(zip(pairs, found))
        return found

    def of(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The same for many pairs at once."""
        pairs, places = np.unique(before * PAIR + after, return_inverse=True)
        pairs = pairs.tolist()
        found = list(map(self.get, pairs))
        new = [at for at, fits in enumerate(found) if fits is None]
        for at, fits in zip(new, self.learn([pairs[at] for at in new]) if new else []):
            found[at] = fits
        return np.array(found, bool)[places]


class Pieces:
    """The vocabulary of a SentencePiece model file with byte pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.skipped = {before: len(processor.encode(before)) for before in ".x"}
        self.size = size = processor.get_piece_size()
        scores = [processor.get_score(i) for i in range(size)]
        self.merges = all(map(float.is_integer, scores))  # a BPE model
        if self.merges:  # single characters may have far lower scores
            scores = [max(score, -size) - size for score in scores]
        # pieces with id and score; beginnings of pieces that are none themselves with None
        self.ids: dict[str, tuple[int, float] | None] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.ids[piece] = (i, scores[i])
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        if any(CHUNK.sub("", piece, count=1) for piece in self.ids):
            raise ValueError("a piece spans several words or both letters and other characters")
        self.texts = [processor.id_to_piece(i) for i in range(size)]
        self.fits = Fits(self)
        self.unknown = min(score for _, score in self.ids.values()) - UNKNOWN
        for piece in list(self.ids):
            for end in range(1, len(piece)):
                self.ids.setdefault(piece[:end], None)
        # the same as a tree for many look-ups at once: node 0 is the empty text, and a node's
        # number with the next character leads to another node
        nodes = {"": 0} | {piece: node for node, piece in enumerate(self.ids, 1)}
        steps = np.array([nodes[p[:-1]] * PAIR + ord(p[-1]) for p in self.ids], np.int64)
        self.next_nodes = np.argsort(steps) + 1
        self.steps = steps[self.next_nodes - 1]
        self.node_pieces = np.array([-1, *(found[0] if found else -1 for found in self.ids.values())])
        self.node_scores = np.array([0.0, *(found[1] if found else 0.0 for found in self.ids.values())])

    def encode(self, word: str) -> list[int]:
        """The model's own encoding of a word."""
        return self.encode_all([word])[0]

    def encode_all(self, words: list[str]) -> list[list[int]]:
        """The model's own encodings of words."""
        # the processor puts a space in front; no piece reaches from this character into the word
        before = ["." if LETTER.match(word) else "x" for word in words]
        found = self.processor.encode([b + word for b, word in zip(before, words)], num_threads=1)
        return [ids[self.skipped[b] :] for b, ids in zip(before, found)]

    def spell(self, pieces: list[int]) -> list[int]:
        """The ids of pieces; a character without piece, numbered after them, gives its bytes."""
        if not pieces or max(pieces) < self.size:
            return pieces
        ids: list[int] = []
        for piece in pieces:
            if piece < self.size:
                ids.append(piece)
            else:
                spelled = chr(piece - self.size).encode("utf-8", "replace")
                ids.extend(map(self.byte_ids.__getitem__, spelled))
        return ids

    def forward(self, word: str) -> tuple[list[list[Edge]], list[float], list[Edge | None]]:
        """The Viterbi pass: the lattice by the pieces' starts and, for every place, the score of
        the best way there and its last piece.

        In a BPE model, the best way to a place is the only one whose pieces all fit.
        """
        size, lookup, fits, merges = len(word), self.ids.get, self.fits, self.merges
        edges, best = [], [0.0] * (size + 1)
        came: list[Edge | None] = [None] * (size + 1)
        for start in range(size):
            here, starting = best[start], []
            before = came[start][1] * PAIR if start else 0
            edges.append(starting)
            for end in range(start + 1, size + 1):
                found = lookup(word[start:end], MISSING)
                if found is None and end > start + 1:
                    continue  # only longer pieces begin like this
                if found is MISSING or found is None:
                    if end > start + 1:
                        break
                    found = self.size + ord(word[start]), self.unknown
                piece, score = found
                starting.append((end, piece, score))
                if merges:
                    if came[end] is None and (not start or fits[before + piece]):
                        best[end], came[end] = here + score, (start, piece, score)
                elif came[end] is None or here + score > best[end]:
                    best[end], came[end] = here + score, (start, piece, score)
        return edges, best, came

    def lattice(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the words' characters: where they start, lengths, ids and scores.

        ``left`` counts the characters from each one to the end of its word.
        """
        at, node, length, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            step = node * PAIR + codes[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            exists = self.steps[place] == step
            node = np.where(exists, self.next_nodes[place], 0)
            piece, score = self.node_pieces[node], self.node_scores[node]
            length += 1
            if length == 1:  # a character without piece
                score = np.where(piece < 0, self.unknown, score)
                piece = np.where(piece < 0, self.size + codes, piece)
            is_piece = piece >= 0
            found.append((at[is_piece], np.full(is_piece.sum(), length), piece[is_piece], score[is_piece]))
            longer = exists & (left[at] > length)
            at, node = at[longer], node[longer]
        return tuple(map(np.concatenate, zip(*found)))

    def first_two(self, word: str) -> tuple[list[int], float]:
        """The ids of a word's best segmentation, and how much more the second best one costs."""
        ids, cost = self.first_two_of([word])[0]
        return np.frombuffer(ids, np.int32).tolist(), cost

    def first_two_of(self, words: list[str]) -> list[tuple[bytes, float]]:
        """The same for many words, whose lattices are searched side by side; ids as 32-bit numbers.

        In a BPE model, the second best has one pair that doesn't fit: it is the best way to some
        place and the best way from there. In a unigram model, it leaves the best way for one piece.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_of, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)
        left = ends[word_of] - np.arange(len(codes))
        at, length, piece, score = self.lattice(codes, left)
        # a word has one place more than characters; pieces are taken by their start in the word
        step = sizes[word_of[at]] - left[at]
        order = np.argsort(step, kind="stable")
        start, piece, score = (at + word_of[at])[order], piece[order], score[order]
        end = start + length[order]
        bounds = np.searchsorted(step[order], np.arange(sizes.max() + 1)).tolist()
        slices = [slice(*pair) for pair in zip(bounds, bounds[1:])]
        last = ends + np.arange(len(words))
        begin = last - sizes
        places = len(codes) + len(words)
        lowest = float("-inf")

        best, came, into = np.full(places, lowest), np.full(places, -1), np.zeros(places, np.int64)
        best[begin] = 0.0
        for here in slices:
            a, b, p = start[here], end[here], piece[here]
            reached = best[a] + score[here]
            if self.merges:
                better = came[b] < 0
                later = np.flatnonzero(better & (came[a] >= 0))
                better[later] = self.fits.of(into[a[later]], p[later])
            else:
                better = reached > best[b]
            a, b = a[better], b[better]
            best[b], came[b], into[b] = reached[better], a, p[better]

        rest, first = np.full(places, lowest), np.full(places, -1)
        rest[last] = 0.0
        for here in reversed(slices):
            a, b, p = start[here], end[here], piece[here]
            onward = score[here] + rest[b]
            if self.merges:
                fits = first[b] < 0
                inner = np.flatnonzero(~fits)
                fits[inner] = self.fits.of(p[inner], first[b[inner]])
                first[a[fits]], rest[a[fits]] = p[fits], onward[fits]  # the longest, put last, stays
            else:
                np.maximum.at(rest, a, onward)

        on_way, place = np.zeros(places, bool), last
        while len(place):
            on_way[place] = True
            place = came[place]
            place = place[came[place] >= 0]
        if self.merges:
            second = best + rest
            second[on_way] = second[begin] = lowest
            second = np.maximum.reduceat(second, begin)
        else:
            second = np.full(len(words), lowest)
            other = on_way[end] & (came[end] != start)
            a, b = start[other], end[other]
            np.maximum.at(second, np.searchsorted(last, b), best[a] + score[other] + rest[b])
        costs = np.where(second > lowest, best[last] - second, np.inf) + MISFIT * self.merges
        own = into[on_way].astype(np.int32)
        stops = np.cumsum(np.add.reduceat(on_way, begin, dtype=np.int64)).tolist()
        ids = [own[a:b] for a, b in zip([0, *stops], stops)]
        for word in np.unique(np.searchsorted(stops, np.flatnonzero(own >= self.size), "right")):
            ids[word] = np.array(self.spell(ids[word].tolist()), np.int32)
        return list(zip([i.tobytes() for i in ids], costs.tolist()))

    def segment(self, word: str, n: int) -> list[Segmentation]:
        """The best ``n`` segmentations of ``word`` as (score, ids), best first."""
        starting, best, came = self.forward(word)
        edges: list[list[Edge]] = [[] for _ in best]  # by the pieces' ends
        bound = [0.0] + [float("-inf")] * len(word)  # best scores, whether or not the pieces fit
        for start, found in enumerate(starting):
            for end, piece, score in found:
                edges[end].append((start, piece, score))
                bound[end] = max(bound[end], bound[start] + score)
        # entries: minus the best total, a tie-breaker, the place, the tail's score and pieces
        queue, out, order = [(-best[-1], 0, len(word), 0.0, None)], [], 0
        while queue and len(out) < n:
            total, _, place, tail, path = heapq.heappop(queue)
            if not place:
                pieces: list[int] = []
                while path:
                    pieces.append(path[0])
                    path = path[1]
                out.append((-total, tuple(self.spell(pieces))))
                continue
            for start, piece, score in edges[place]:
                order += 1
                reached = tail + score
                if path and not self.fits[piece * PAIR + path[0]]:
                    reached -= MISFIT
                fitting = not start or self.fits[came[start][1] * PAIR + piece]
                ahead = best[start] if fitting else bound[start] - MISFIT
                heapq.heappush(queue, (-(ahead + reached), order, start, reached, (piece, path)))
        return out

    def decode(self, pieces: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts in front."""
        text = b"".join(map(self.bytes_of.__getitem__, pieces)).decode("utf-8", "replace")
        return text.removeprefix(" ")


class Encoder:
    """Segments texts, remembering the words it has seen."""

    def __init__(self, pieces: Pieces, n: int):
        self.pieces, self.n = pieces, n
        self.best: dict[str, tuple[bytes, float]] = {}  # with the cost of the second choice
        self.others: dict[str, list[tuple[float, list[int]]]] = {}  # where they were needed

    def _others(self, word: str) -> list[tuple[float, list[int]]]:
        """A word's further segmentations with what they cost more than the best."""
        if word not in self.others:
            (top, _), *found = self.pieces.segment(word, self.n)
            self.others[word] = [(top - score, list(ids)) for score, ids in found]
        return self.others[word]

    def _changes(self, words: list[str], costs: tuple[float, ...]) -> list[tuple[int, list[tuple[float, list[int]]]]]:
        """The words with the cheapest second choices, by place, with their other segmentations."""
        chosen = np.argsort(np.array(costs), kind="stable")[: self.n - 1].tolist()
        return [(at, self._others(words[at])) for at in sorted(chosen)]

    def _learn(self, words: set[str]) -> None:
        """Search new words, those of similar length together."""
        if len(self.best) > WORDS:
            self.best, self.others = {}, {}
        new = sorted(words - self.best.keys(), key=len)
        while new:
            count = max(1, CHARACTERS // max(1, len(new[-1])))
            part = new[-count:]
            del new[-count:]
            self.best.update(zip(part, self.pieces.first_two_of(part)))

    def encode(self, text: str) -> tuple[np.ndarray, list[dict]]:
        """The best pieces, and further segmentations as costs and changed words."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, list[dict]]]:
        """The same for several texts, whose new words are searched together."""
        split = [CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self._learn(set().union(*split))
        return list(map(self._put_together, split))

    def _put_together(self, words: list[str]) -> tuple[np.ndarray, list[dict]]:
        """A text's segmentations from those of its words."""
        if not words:
            return np.zeros(0, np.int32), []
        found, costs = zip(*map(self.best.__getitem__, words))
        pieces = np.frombuffer(b"".join(found), np.int32)
        # only the words with the cheapest second choices can take part in the next best texts
        ways: list[tuple[float, list[tuple[int, list[int]]]]] = [(0.0, [])]
        for at, others in self._changes(words, costs):
            options = [(0.0, None), *others]
            ways = heapq.nsmallest(
                self.n,
                (
                    (cost + more, changes + [(at, ids)] if ids else changes)
                    for cost, changes in ways
                    for more, ids in options
                ),
                key=lambda way: way[0],
            )
        further = [
            {"cost": cost, "changes": [{"word": at, "pieces": ids} for at, ids in changes]}
            for cost, changes in ways[1:]
        ]
        return pieces, further


def encoded(model: bytes, text: str = "text", n_best: int = 3) -> Column:
    """Struct of ``pieces``, ``alternatives`` and whether decoding gives the text back."""

    @F.pandas_udf(
        "pieces array<int>, alternatives array<struct<cost double, "
        "changes array<struct<word int, pieces array<int>>>>>, round_trip boolean"
    )
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Pieces(model)
        encoder = Encoder(vocabulary, n_best)
        parts = (texts[at : at + TEXTS] for texts in batches for at in range(0, len(texts), TEXTS))
        for texts in parts:
            found = encoder.encode_all([t or "" for t in texts])
            yield pd.DataFrame(
                {
                    "pieces": [pieces for pieces, _ in found],
                    "alternatives": [further for _, further in found],
                    "round_trip": [
                        vocabulary.decode(pieces.tolist()) == (t or "")
                        for (pieces, _), t in zip(found, texts)
                    ],
                }
            )

    return encode(F.col(text))


def read_model(model_path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with a column ``encoding``; see ``encoded``."""
    return docs.withColumn("encoding", encoded(read_model(model_path)))


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Every document as SentencePiece ids, with its next best segmentations."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model_path).select("doc_id", "encoding.*")
