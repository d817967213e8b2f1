"""Token counts under a unigram model, with the work of common prefixes shared.

The best segmentation of every prefix of a pre-token is found from those of its shorter prefixes. Distinct pre-tokens
are visited in sorted order, which is a depth-first walk of their trie: the scores of the prefix that a pre-token shares
with the one before it are still on the stack. Counts at the terminals are kept per Python worker.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import slices

KEPT_WORDS = 1 << 19
WORD_START = "▁"
UNKNOWN_COST = 20_000_000


class UnigramCounter(dict):
    """Maps a pre-token to the number of tokens in its cheapest segmentation; of equal ones, the one with fewest tokens.

    costs: what each piece costs, in millionths of a nat. A character that no piece covers costs UNKNOWN_COST and
    counts as its UTF-8 bytes.
    """

    def __init__(self, costs: dict[str, int]) -> None:
        super().__init__()
        self.costs = costs
        self.longest: dict[str, int] = {}
        for piece in costs:
            self.longest[piece[-1]] = max(len(piece), self.longest.get(piece[-1], 1))

    def learn(self, words: Iterable[str]) -> dict[str, int]:
        out = {}
        costs, longest = self.costs, self.longest
        before = ""
        best: list[tuple[int, int]] = [(0, 0)]  # cost and tokens of each prefix of the word before
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                cost, count = best[end - 1]
                low = (cost + UNKNOWN_COST, count + len(last.encode("utf-8", "replace")))
                for start in range(max(0, end - longest.get(last, 0)), end):
                    own = costs.get(word[start:end])
                    if own is not None:
                        cost, count = best[start]
                        if cost + own <= low[0]:
                            low = min(low, (cost + own, count + 1))
                best.append(low)
            out[word] = best[-1][1]
            before = word
        if len(self) < KEPT_WORDS:
            self.update(out)
        return out

    def count(self, texts: list[str]) -> list[int]:
        words = [[WORD_START + w for w in text.split()] for text in texts]
        new = self.learn({w for own in words for w in own if w not in self})
        if new.keys() <= self.keys():
            return [sum(map(self.__getitem__, own)) for own in words]
        return [sum(self[w] if w in self else new[w] for w in own) for own in words]


def piece_costs(path: str) -> dict[str, int]:
    """Costs of a vocabulary's ordinary pieces: pieces are used in inverse proportion to their rank in the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (n + 1) for n in range(len(usual))))
    return {model.id_to_piece(i): round(1e6 * (math.log(n + 1) + total)) for n, i in enumerate(usual)}


@functools.lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """The counter of a vocabulary file, loaded once in each Python worker."""
    return UnigramCounter(piece_costs(path))


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of a text, split at white space first. Null, empty and blank texts have none.

    `vocabulary` is the path of the piece file, present on every machine.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(vocabulary)
        for texts in batches:
            counts: list[int] = []
            for start, end in slices(texts):
                counts += own.count([t or "" for t in texts[start:end].to_pylist()])
            yield pa.array(counts, type=pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", token_count(F.col("text"), path).alias("n_tokens"))
