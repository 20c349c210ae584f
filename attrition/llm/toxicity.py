"""Toxicity of texts from their nearest labelled examples.

Examples are vectors of TF-IDF weights over the words, and beginnings of words,
that mark one label in the examples. An inverted index lists for each term the
examples that hold it, in blocks, with the largest weight of each block. A text
visits blocks by falling bound on their cosine and stops once no block can hold
a nearer example, so the neighbours are exact. Nearer examples weigh more in
the vote. Fitting uses a bounded sample of labelled rows; every text is scored
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import chunks, mix, whole_texts, words

#: Bytes of a word's beginning that count as a term of their own, for inflected and compound words.
STEM = 4


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of texts, and the text that each stands in."""
    found = words(texts, punctuation=False)
    text = found.text_of_word()
    return np.concatenate([found.hashes(), mix(found.hashes(prefix=STEM))]), np.concatenate([text, text])


@dataclass
class ExampleIndex:
    """Block-max inverted index over unit vectors of examples."""

    terms: np.ndarray          # sorted hashes of the terms
    idf: np.ndarray
    postings: list             # for each term: example numbers and weights
    block_max: np.ndarray      # largest weight of each term in each block
    labels: np.ndarray         # by example number
    ids: np.ndarray
    block: int
    rate: float                # share of label 1 among examples that hold no term

    def vectors(self, texts: pa.Array) -> list[dict[int, float]]:
        """The TF-IDF unit vector of each text as a mapping from term number to weight."""
        hashes, text = terms(texts)
        at = np.searchsorted(self.terms, hashes).clip(max=max(len(self.terms) - 1, 0))
        known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        pairs, counts = np.unique(text[known] * max(len(self.terms), 1) + at[known], return_counts=True)
        row, term = np.divmod(pairs, max(len(self.terms), 1))
        weight = (1 + np.log(counts)) * self.idf[term]
        norm = np.sqrt(np.bincount(row, weight ** 2, minlength=len(texts)))
        weight = weight / norm[row]
        out: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for r, t, w in zip(row.tolist(), term.tolist(), weight.tolist()):
            out[r][t] = w
        return out

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine, ties by example number, and their cosines."""
        key = list(vector)
        bounds = np.array([vector[t] for t in key]) @ self.block_max[key]
        best = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best[0]) == k and bounds[b] < best[1][-1] - 1e-12:
                break
            low, score = b * self.block, np.zeros(self.block)
            for t in key:
                examples, weights = self.postings[t]
                a, z = np.searchsorted(examples, (low, low + self.block))
                score[examples[a:z] - low] += vector[t] * weights[a:z]
            hit = np.flatnonzero(score > 0)
            at, cosine = np.concatenate([best[0], hit + low]), np.concatenate([best[1], score[hit]])
            order = np.lexsort((at, -np.round(cosine, 12)))[:k]
            best = at[order], cosine[order]
        return best

    def score(self, vector: dict[int, float], k: int) -> tuple[float, list[int]]:
        """Vote of the k nearest examples, each weighted by its cosine squared, and the nearest three."""
        if not vector:
            return self.rate, []
        at, cosine = self.nearest(vector, k)
        weight = cosine ** 2
        # One vote at the rate of texts without any term keeps scores of few or far neighbours moderate.
        return float((weight @ self.labels[at] + self.rate) / (weight.sum() + 1)), self.ids[at[:3]].tolist()


def fit_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 12_000,
                 min_examples: int = 5, lift: float = 8.0, block: int = 64) -> ExampleIndex:
    """Build the index from at most ``max_examples`` labelled documents, chosen by a hash of their id.

    Terms must stand in ``min_examples`` examples and be ``lift`` times as
    frequent under one label as under the other. Rows without id or label are
    left out; with conflicting labels the larger one counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, text = terms(part["text"])
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])]))[: len(hashes)]
                counts = np.diff(np.append(new, len(hashes)))
                ends = np.searchsorted(text[new], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "label": part["label"],
                    "terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new].view(np.int64))),
                    "counts": pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))})

    # The chosen ids are bounded by max_examples, so they fit any broadcast.
    rows = whole_texts(docs).join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(distinct_terms, "doc_id long, label int, terms array<long>, counts array<int>")
    # Frequencies of terms come from Spark; only terms that mark a label reach the driver.
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    share = lambda n, total: (F.col(n) + 0.5) / F.lit(total + 1.0)
    each = rows.select("doc_id", "label", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("doc_id", "label", F.col("x.terms").alias("term"), F.col("x.counts").alias("n"))
    marking = each.groupBy("term").agg(F.sum("label").alias("one"), F.sum(1 - F.col("label")).alias("zero")) \
        .where((F.col("one") + F.col("zero") >= min_examples) & ((share("one", ones) >= lift * share("zero", zeros)) | (share("zero", zeros) >= lift * share("one", ones))))
    vectors = each.join(F.broadcast(marking.select("term", (F.col("one") + F.col("zero")).alias("df"))), "term").toPandas()

    found, term = np.unique(vectors["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    df = np.bincount(term, minlength=len(found))
    idf = np.log((1 + ones + zeros) / (1 + df)) + 1
    weight = (1 + np.log(vectors["n"].to_numpy(float))) * idf[term]
    # Examples of the same heaviest term stand together, which keeps the blocks' bounds tight.
    vectors = vectors.assign(term=term, weight=weight).sort_values(["doc_id", "weight"], ascending=[True, False])
    heads = vectors.drop_duplicates("doc_id").sort_values(["term", "doc_id"])
    number = dict(zip(heads["doc_id"], range(len(heads))))
    example = vectors["doc_id"].map(number).to_numpy(np.int64)
    norm = np.sqrt(np.bincount(example, vectors["weight"] ** 2, minlength=len(heads)))
    weight, term = vectors["weight"].to_numpy() / norm[example] if len(heads) else np.zeros(0), vectors["term"].to_numpy()
    order = np.lexsort((example, term))
    example, weight, term = example[order], weight[order], term[order]
    cuts = np.searchsorted(term, np.arange(len(found) + 1))
    block_max = np.zeros((len(found), len(heads) // block + 1))
    np.maximum.at(block_max, (term, example // block), weight)
    marked = int(heads["label"].sum())
    return ExampleIndex(found, idf, [(example[a:b], weight[a:b]) for a, b in zip(cuts, cuts[1:])], block_max,
                        heads["label"].to_numpy(float), heads["doc_id"].to_numpy(np.int64), block,
                        (ones - marked + 0.5) / (ones + zeros - len(heads) + 1.0))


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 25) -> DataFrame:
    """Rows (doc_id, score, predicted, evidence): the chance of label 1 and the nearest examples' ids.

    Texts without any known term, empty and null ones too, get the rate of such
    examples. Repeated rows are each scored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple[float, list[int]]] = {}
        for batch in batches:
            for part in chunks(batch):
                scored = []
                for vector in index.vectors(part["text"]):
                    key = tuple(vector.items())
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[key] = index.score(vector, neighbours)
                    scored.append(known[key])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "score": pa.array([s for s, _ in scored], pa.float64()),
                    "predicted": pa.array([int(s >= 0.5) for s, _ in scored], pa.int32()),
                    "evidence": pa.array([e for _, e in scored], pa.list_(pa.int64()))})

    return whole_texts(docs).mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")
