"""The main text of web pages, by a recurrent network that labels every block.

A page is the sequence of its text blocks.  Each block is described by the elements it
stands in, by its hashed words and by its size; a bidirectional LSTM in numpy reads the
sequence both ways, so that a block is judged by the whole page around it.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.llm.html_blocks import Block, read_blocks
from bankpanel.llm.page_layouts import example_page

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 32, 12
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 5
# Example pages, and the most pages whose words they are made of.
EXAMPLES, WORD_PAGES = 1500, 200
_BATCH_BLOCKS = 4096


@lru_cache(maxsize=1 << 17)
def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_BUCKETS


@lru_cache(maxsize=1 << 14)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_BUCKETS, np.float32)
    for mark in path:
        out[zlib.crc32(mark.encode("utf-8", "replace")) % PATH_BUCKETS] = 1
    return out


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        words = block.text.lower().split()
        row[:PATH_BUCKETS] = _path_vector(block.path)
        counts = np.bincount(list(map(_bucket, words)), minlength=WORD_BUCKETS)
        row[PATH_BUCKETS : PATH_BUCKETS + WORD_BUCKETS] = counts / len(words)
        size = len(block.text)
        row[-5:] = np.log(size) / 5, np.log1p(len(words)) / 4, block.linked / size, block.text[-1] in ".!?", 1
    return out


class Lstm:
    """One direction of the network: gates for every step of a batch of sequences."""

    def __init__(self, chance: np.random.Generator):
        self.w = (chance.normal(size=(INPUTS, 4 * HIDDEN)) * 0.1).astype(np.float32)
        self.u = (chance.normal(size=(HIDDEN, 4 * HIDDEN)) * 0.2).astype(np.float32)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """States of shape (steps, sequences, HIDDEN); masked steps pass the state on."""
        driven = x @ self.w
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, self.saved = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            gates = driven[t] + h @ self.u
            opened = 0.5 * (1 + np.tanh(0.5 * gates[:, : 3 * HIDDEN]))
            i, f, o = opened[:, :HIDDEN], opened[:, HIDDEN : 2 * HIDDEN], opened[:, 2 * HIDDEN :]
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if keep:
                self.saved.append((h, c, i, f, o, g, squashed, m))
            c, h = np.where(m, new, c), np.where(m, o * squashed, h)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the two matrices for the slope at every state."""
        du, driven = np.zeros_like(self.u), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros(slope.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, m = self.saved[t]
            dh = dh + slope[t]
            inner = np.where(m, dc + dh * o * (1 - squashed**2), 0)
            gate = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), inner * i * (1 - g**2)], 1)
            driven[t] = gate
            du += h.T @ gate
            dh, dc = np.where(m, 0, dh) + gate @ self.u.T, np.where(m, inner * f, dc)
        return [x.reshape(-1, INPUTS).T @ driven.reshape(-1, 4 * HIDDEN), du]


class BlockLabeller:
    """Both directions and the output weights."""

    def __init__(self, seed: int = 0):
        chance = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(chance), Lstm(chance)
        self.out = np.zeros(2 * HIDDEN + INPUTS, np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        return np.concatenate([self.ahead.forward(x, mask, keep), self.back.forward(x[::-1], mask[::-1], keep)[::-1], x], 2)

    def odds(self, pages: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Log-odds that each block belongs to the main text, page by page."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        found: list = [None] * len(pages)
        while order:
            longest = max(1, len(pages[order[-1]]))
            group = [order.pop() for _ in range(min(len(order), max(1, _BATCH_BLOCKS // longest)))]
            x, mask = _padded([pages[i] for i in group])
            odds = self._read(x, mask) @ self.out
            for k, i in enumerate(group):
                found[i] = odds[: len(pages[i]), k]
        yield from found

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 6, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the logistic loss of all blocks."""
        weights = [self.ahead.w, self.ahead.u, self.back.w, self.back.u, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        chance = np.random.default_rng(1)
        for turn in range(rounds):
            # Pages of similar length share a batch.
            order = np.argsort([len(p) + chance.random() * 4 for p in pages])
            for group in chance.permutation(-(-len(order) // batch)):
                chosen = order[group * batch : (group + 1) * batch]
                x, mask = _padded([pages[i] for i in chosen])
                y, _ = _padded([labels[i][:, None] for i in chosen])
                states = self._read(x, mask, keep=True)
                wrong = np.where(mask, 1 / (1 + np.exp(-np.clip(states @ self.out, -30, 30))) - y[..., 0], 0).astype(np.float32) / mask.sum()
                slope = wrong[..., None] * self.out
                gradients = [
                    *self.ahead.backward(x, slope[..., :HIDDEN]),
                    *self.back.backward(x[::-1], slope[::-1, :, HIDDEN : 2 * HIDDEN]),
                    np.tensordot(wrong, states, ((0, 1), (0, 1))),
                ]
                step += 1
                for w, g, a, b in zip(weights, gradients, first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (1 - turn / rounds) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        self.ahead.saved = self.back.saved = []


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(steps, sequences, inputs), and which steps each sequence has."""
    lengths = np.array([len(r) for r in rows])
    x = np.zeros((max(1, lengths.max()), len(rows), rows[0].shape[1]), np.float32)
    for k, r in enumerate(rows):
        x[: len(r), k] = r
    return x, np.arange(len(x))[:, None] < lengths


def train_labeller(words: list[str], examples: int = EXAMPLES, seed: int = 0) -> BlockLabeller:
    """A labeller trained on example pages made of the given words."""
    chance, pages, labels = random.Random(seed), [], []
    for _ in range(examples):
        html, main = example_page(words or ["text"], chance)
        blocks, left = read_blocks(html), [" ".join(m.split()) for m in main]
        label = np.zeros(len(blocks), np.float32)
        for i, block in enumerate(blocks):
            if left and block.text == left[0]:
                label[i] = 1
                del left[0]
        pages.append(describe(blocks))
        labels.append(label)
    model = BlockLabeller(seed)
    model.train(pages, labels)
    return model


def page_words(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> list[str]:
    """Words of a few pages (those with the smallest hashes of their ids), to fill example pages with."""
    # Ids alone are ordered, so that no task or the driver gathers whole pages.
    filled = pages.where(F.col(html_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    chosen = filled.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(WORD_PAGES)
    text = F.substring(F.regexp_replace("html", "<[^>]*>", " "), 1, 5000)
    texts = filled.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(text).alias("text")).collect()
    return sorted({w for r in texts for w in re.findall(r"[^\W\d_]+[,.]?", r["text"])})


def extract_main_text(
    pages: DataFrame, model: BlockLabeller | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col`` and the main text of every page, its blocks joined by line ends.

    Null and empty pages, and pages without main text, give an empty text.  Without a
    ``model`` one is trained on example pages with words from ``pages``.  Repeated pages
    keep their rows; further columns are not looked at.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or train_labeller(page_words(pages, id_col, html_col)))

    def run(batches):
        for batch in batches:
            texts = []
            for start in range(0, batch.num_rows, 256):
                blocks = [read_blocks(h.as_py()) for h in batch["html"][start : start + 256]]
                for page, odds in zip(blocks, sent.value.odds([describe(b) for b in blocks])):
                    texts.append("\n".join(b.text for b, o in zip(page, odds) if o > 0))
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(run, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")
