"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. For every place of the code, a binary
classifier over hashed byte n-grams predicts that bit. A text gets the language
whose codeword loses least against all predictions, each place weighing as much
as its classifier is to be trusted; two codewords nearly as close make the answer
ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.storage import saved
from gridledger.llm.text_maps import add_from_text

FEATURES = 2048
ROWS_PER_LANGUAGE = 1_000  # labelled documents (about) that the classifiers are fitted on
UNKNOWN = "und"
AMBIGUOUS_MARGIN = 0.02


def ngram_vector(text: str) -> np.ndarray:
    """Damped frequencies of hashed byte pairs, triples and quadruples of the lower-cased text, as a unit vector."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    gram = b
    for size in (2, 3, 4):
        if len(b) < size:
            break
        gram = gram[:-1] * np.uint32(257) + b[size - 1 :]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / (np.linalg.norm(counts) or 1.0)).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A code of one row for each language: all splits into two sides for up to 6 languages, else the widest of some random codes."""
    if languages <= 6:
        splits = [[1 if side >> i & 1 else -1 for i in range(languages)] for side in range(1, 1 << max(1, languages - 1))]
        return np.array(splits, np.float64).T
    rng, best, width = np.random.default_rng(seed), None, -1
    for _ in range(50):
        code = rng.choice([-1.0, 1.0], (languages, int(np.ceil(10 * np.log2(languages)))))
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * code.shape[1]
        if apart.min() > width and (np.abs(code.sum(0)) < languages).all():
            best, width = code, apart.min()
    return best


class LanguageModel:
    """Codewords, one linear classifier for each of their places, and the places' weights."""

    def __init__(self, counts: dict[str, int], read: Callable[[], Iterable[tuple[np.ndarray, list[str]]]]):
        """Fits on blocks of (vectors, languages), which `read` gives anew each time; `counts` has the vectors of each language."""
        self.names = sorted(counts)
        self.code = codewords(len(self.names))
        index = {name: i for i, name in enumerate(self.names)}
        share = np.array([1 / counts[name] for name in self.names], np.float32)  # each language counts alike
        size, code = FEATURES + 1, self.code.astype(np.float32)
        gram, sums = np.eye(size) * 1e-3, np.zeros((size, code.shape[1]))
        for vectors, languages in read():
            rows = np.array([index[name] for name in languages])
            x, balance = np.pad(vectors, ((0, 0), (0, 1)), constant_values=1), share[rows][:, None]
            gram += x.T @ (x * balance)
            sums += x.T @ (code[rows] * balance)
        self.weights = np.linalg.solve(gram, sums).astype(np.float32)
        right = np.zeros(code.shape[1])
        for vectors, languages in read():
            right += ((vectors @ self.weights[:-1] + self.weights[-1]) * code[[index[name] for name in languages]] > 0).sum(0)
        right /= sum(counts.values())
        self.trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row the language's index, its score from 0 to 1 and the lead over the next language."""
        bits = vectors @ self.weights[:-1] + self.weights[-1]
        loss = ((np.exp(-2 * bits) * self.trust) @ (self.code > 0).T + (np.exp(2 * bits) * self.trust) @ (self.code < 0).T) / self.trust.sum()
        closeness = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
        score = closeness / closeness.sum(1, keepdims=True)
        ranked = np.sort(score, 1)
        return score.argmax(1), score.max(1), ranked[:, -1] - (ranked[:, -2] if len(self.names) > 1 else 0)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fits on about ROWS_PER_LANGUAGE documents of each language, chosen by a hash of their key; null without labelled rows."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("_lang")).count()
    parts = 1 << 30
    share = sizes.select("_lang", (F.least(F.lit(1.0), ROWS_PER_LANGUAGE / F.col("count")) * parts).cast("long").alias("_share"))
    place = F.pmod(F.xxhash64(F.lit("languages"), key), F.lit(parts))
    chosen = labelled.join(F.broadcast(share), (F.col(lang) == F.col("_lang")) & (place < F.col("_share")), "left_semi")
    rows = saved(add_from_text(chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text")), "text",
                               lambda: lambda texts: [[ngram_vector(t).astype(np.float16).tobytes() for t in texts]], {"vector": pa.binary()}))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None

    def read() -> Iterable[tuple[np.ndarray, list[str]]]:
        found = rows.toLocalIterator()  # never all languages at once
        while some := list(islice(found, 500)):
            yield np.stack([np.frombuffer(r.vector, np.float16) for r in some]).astype(np.float32), [r.lang for r in some]

    return LanguageModel(counts, read)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Adds lang_pred, score and ambiguous to all columns of `docs` (the text only if `keep_text`).

    Null texts and texts without a letter get `und` with score 0, and so does every
    text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def run(texts: list[str | None]) -> tuple:
            names, scores, unsure = [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
            rows = [i for i, t in enumerate(texts) if known and t and any(map(str.isalpha, t))]
            for at in range(0, len(rows), 500):
                some = rows[at : at + 500]
                for i, best, score, lead in zip(some, *known.predict(np.stack([ngram_vector(texts[i]) for i in some])), strict=True):
                    names[i], scores[i], unsure[i] = known.names[best], float(score), bool(lead < AMBIGUOUS_MARGIN)
            return names, scores, unsure

        return run

    return add_from_text(docs, text, start, {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}, keep_text)
