"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie over bytes. When no piece goes on with the next byte,
a node's failure link leads to the node for what is left after the pieces that
greedy matching takes there; how many these are is stored with the node. So
each byte is read once and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KNOWN_WORDS = 200_000


class PieceCounter(dict):
    """Number of greedy pieces by word. A word that can't be matched counts as one.

    Remembers words up to a bound and then starts afresh.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.step[node]:
                    self.step[node][byte] = len(self.step)
                    self.step.append({})
                node = self.step[node][byte]
            if node:
                whole.add(node)
        self.fail, self.popped = [-1] * len(self.step), [0] * len(self.step)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.step[parent].items():
                queue.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                left, count = self.fail[parent], self.popped[parent]
                while left >= 0 and byte not in self.step[left]:
                    count += self.popped[left]
                    left = self.fail[left]
                if left >= 0:
                    self.fail[node], self.popped[node] = self.step[left][byte], count

    def count(self, word: bytes) -> int:
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for byte in word:
            while byte not in step[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[node][byte]
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total if node == 0 else 1

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = self.count(b" " + word)
        return found


def rank_file_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a rank file (base64 piece and rank per line).

    By default the byte-level file in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_pieces(documents: DataFrame, pieces: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of each whole text.

    Words are matched one by one, each with a space before it, as pieces at the
    start of a word have one. Null and empty texts have no tokens. The
    vocabulary goes to every task; it is a file of a fixed size.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def counts(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.array([len(w) for w in words], np.int64)),
                 pa.array(np.array([sum(map(counter.__getitem__, w)) for w in words], np.int64))],
                ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(counts, "doc_id long, n_words long, n_tokens long")
