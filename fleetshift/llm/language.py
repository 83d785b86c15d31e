"""Language identification with unigram models over subword pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed vocabulary. The likelihood of a word is the
sum over all ways to cut it into pieces, which a forward pass gives without listing them. A text's
likelihood is the product over its words. Training is expectation-maximisation over word counts.

Null or letterless texts get the language `und` and score 0. Runs of over 32 letters are scored in parts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetshift.llm.words import WordMemo, count_words, sample_by_label, text_function

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}{1,32}")
WORD_START = "▁"


def read_pieces(vocabulary: str) -> set[str]:
    """The lower-cased letter pieces of a SentencePiece model file, `▁` marking a word's start."""
    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return {p for p in pieces if p.removeprefix(WORD_START).isalpha()}


class SegmentationModel:
    """Piece probabilities for each language, with a letter tree that finds the pieces in many words at once."""

    def __init__(self, languages: list[str], pieces: Iterable[str], letters: Iterable[str]):
        self.languages = languages
        # Code 0 is any letter never seen in training; every other letter is at least a piece of its own.
        self.codes = {c: i + 1 for i, c in enumerate(sorted({*letters, WORD_START}))}
        every = [*self.codes, *sorted({p for p in pieces if len(p) > 1 and set(p) <= self.codes.keys()})]
        tree: list[dict[int, int]] = [{}, {}]  # node 0 is the dead end, node 1 the root
        ends = {}
        for number, piece in enumerate(every, start=2):
            node = 1
            for c in piece:
                code = self.codes[c]
                if code not in tree[node]:
                    tree[node][code] = len(tree)
                    tree.append({})
                node = tree[node][code]
            ends[node] = number
        tree[1][0] = len(tree)  # piece 1: one unseen letter
        ends[len(tree)] = 1
        tree.append({})
        self.step = np.zeros((len(tree), len(self.codes) + 1), np.int32)
        for node, nexts in enumerate(tree):
            self.step[node, list(nexts)] = list(nexts.values())
        self.piece = np.zeros(len(tree), np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.longest = max(map(len, every))
        self.chance = np.full((len(every) + 2, len(languages)), 1 / (len(every) + 1))
        self.chance[0] = 0

    def _groups(self, words: list[str]):
        """Words of one length at a time: their positions and their letter codes."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            get = self.codes.get
            flat = [get(c, 0) for i in at for c in words[i]]
            start = np.full((len(at), 1), self.codes[WORD_START])
            yield at, np.hstack([start, np.array(flat, np.int64).reshape(len(at), length)])

    def _pieces(self, letters: np.ndarray):
        """Start, end and piece numbers of the pieces that stand anywhere in the words."""
        for i in range(letters.shape[1]):
            node = np.ones(len(letters), np.int32)
            for j in range(i, min(i + self.longest, letters.shape[1])):
                node = self.step[node, letters[:, j]]
                piece = self.piece[node]
                if piece.any():
                    yield i, j + 1, piece
                elif not node.any():
                    break

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        total = np.zeros((letters.shape[1] + 1, len(letters), len(self.languages)))
        total[0] = 1
        for i, j, piece in self._pieces(letters):
            total[j] += total[i] * self.chance[piece]
        return total

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Natural log of the summed likelihood of each word under each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, letters in self._groups(words):
            out[at] = np.log(np.maximum(self._forward(letters)[-1], 1e-300))
        return out

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 4, smoothing: float = 0.1) -> SegmentationModel:
        """Expectation-maximisation on `counts`: how often each word occurs in each language."""
        groups = list(self._groups(words))
        for _ in range(rounds):
            expected = np.full_like(self.chance, smoothing)
            for at, letters in groups:
                ahead = self._forward(letters)
                behind = np.zeros_like(ahead)
                behind[-1] = counts[at] / np.maximum(ahead[-1], 1e-300)
                for i, j, piece in reversed(list(self._pieces(letters))):
                    use = self.chance[piece] * behind[j]
                    behind[i] += use
                    for k in range(len(self.languages)):
                        expected[:, k] += np.bincount(piece, ahead[i][:, k] * use[:, k], len(expected))
            expected[0] = 0
            self.chance = expected / expected.sum(0)
        # An unseen letter says nothing about the language.
        self.chance[1] = self.chance[1:].min()
        return self


def fit_languages(
    docs: DataFrame, vocabulary: str, text: str = "text", label: str = "lang", key: str = "doc_id", each: int = 300
) -> SegmentationModel | None:
    """Train on about `each` documents of every language in `docs`; rows without a label or text are left out.

    None if no document has both. The vocabulary is read here, not on the executors.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counted = count_words(sample_by_label(known, label, key, each), text, by=label).collect()
    languages = sorted({r.label for r in counted})
    index: dict[str, int] = {}
    cells = []
    for r in counted:
        for run in LETTERS.findall(r.word.lower()):
            cells.append((index.setdefault(run, len(index)), languages.index(r.label), r.n))
    if not cells:
        return None
    counts = np.zeros((len(index), len(languages)))
    np.add.at(counts, tuple(np.array(cells).T[:2]), np.array(cells)[:, 2])
    counts /= counts.sum(0) / counts.sum(0).max()  # a language with few texts counts as much as any other
    pieces = read_pieces(vocabulary)
    words = [WORD_START + w for w in index]
    most = max(map(len, pieces), default=1)
    found = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 2, min(i + most, len(w)) + 1)} & pieces
    return SegmentationModel(languages, found, {c for w in index for c in w}).fit(list(index), counts)


def predict_language(text: Column, model: SegmentationModel | None) -> Column:
    """A struct of `lang`, the likeliest language, and `score`, its probability at even odds beforehand."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    def prepare():
        width = len(model.languages)

        def score(words: list[str]) -> tuple[np.ndarray, ...]:
            runs = [LETTERS.findall(w) for w in words]
            owner = np.repeat(np.arange(len(words)), [len(r) for r in runs])
            parts = model.log_likelihood([x for r in runs for x in r])
            total = np.zeros((len(words), width + 1))
            for k in range(width):
                total[:, k] = np.bincount(owner, parts[:, k], len(words))
            total[:, width] = np.bincount(owner, minlength=len(words))
            return (total,)

        memo = WordMemo(score)

        def predict(texts: list[str]) -> dict:
            words = [t.lower().split() for t in texts]
            rows = memo.rows([w for ws in words for w in ws])
            ends = np.cumsum([0, *map(len, words)])
            total = np.zeros((len(texts), width + 1))
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    total[i] = memo.columns[0][rows[a:b]].sum(0)
            known = total[:, width] > 0
            odds = np.exp(total[:, :width] - total[:, :width].max(1, keepdims=True))
            best = odds.argmax(1)
            return {
                "lang": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
                "score": np.where(known, 1 / odds.sum(1), 0.0),
            }

        return predict

    return text_function("lang string, score double", prepare)(text)
