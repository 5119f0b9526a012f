"""Document quality by regularised quadratic discriminant analysis.

Each class, good and poor, is a normal distribution over transformed document
statistics with a covariance of its own. Covariances are shrunk towards the
one of all labelled documents and towards the diagonal, so a small class or a
constant statistic does no harm. A document's score compares its Mahalanobis
distances to both classes, using Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text_stats import document_statistics
from meterflow.session import checkpoint_root

SHARES = ("symbol_share", "upper_share", "exclaims_per_word", "dup_line_share", "repeat_word_share", "distinct_word_share")
FEATURES = (*SHARES, "n_words", "mean_word_chars")


def transformed() -> list[Column]:
    """The statistics on scales where their distributions are less skewed: square roots of shares, logarithms of sizes."""
    roots = [F.sqrt(F.col(c)).alias(c) for c in SHARES]
    return [*roots, F.log1p("n_words").alias("n_words"), F.log1p("mean_word_chars").alias("mean_word_chars")]


@dataclass
class Discriminant:
    means: np.ndarray
    #: Inverse Cholesky factors: they turn distances into plain lengths.
    whiten: np.ndarray
    offsets: np.ndarray

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, priors included, for each row of ``x``."""
        z = np.einsum("kij,knj->kni", self.whiten, x[None] - self.means[:, None])
        density = self.offsets[:, None] - 0.5 * (z**2).sum(axis=2)
        return density[1] - density[0]


def fit_discriminant(labelled: DataFrame, features: tuple[str, ...] = FEATURES, to_pooled: float = 0.1, to_diagonal: float = 0.05) -> Discriminant | None:
    """Fit on ``labelled`` (good boolean, the features) from sums that Spark gathers; None without both classes."""
    d = len(features)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = labelled.where("good is not null").groupBy("good").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(f) for f in features]).alias("sums"),
        F.array(*[F.sum(F.col(features[i]) * F.col(features[j])) for i, j in pairs]).alias("products"),
    ).orderBy("good").collect()
    if len(rows) < 2:
        return None
    n = np.array([r["n"] for r in rows], float)
    means = np.array([r["sums"] for r in rows]) / n[:, None]
    scatter = np.zeros((2, d, d))
    for k, r in enumerate(rows):
        for (i, j), v in zip(pairs, r["products"]):
            scatter[k, i, j] = scatter[k, j, i] = v / n[k] - means[k, i] * means[k, j]
    pooled = (n[:, None, None] * scatter).sum(axis=0) / n.sum()
    own = (1 - to_pooled) * scatter + to_pooled * pooled
    spread = np.maximum(np.einsum("ii->i", pooled), 1e-4)
    shrunk = (1 - to_diagonal) * own + to_diagonal * np.diag(spread)
    factors = np.linalg.cholesky(shrunk)
    logs = np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(n / n.sum()) - logs)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, above 0.5: more likely good) of every document.

    ``labels`` has doc_id and quality (1 good, 0 poor); null labels are left
    out. All labelled documents are used; what reaches the driver are sums, as
    many for any number of rows. Without labels of both classes every score is
    0.5. Null and empty texts are scored by their (zero) statistics. The score
    is x / (1 + |x|) of the log-density difference, moved to 0..1: unlike a
    logistic curve it still ranks documents far from the border.
    """
    checkpoint_root(documents.sparkSession)
    stats = document_statistics(documents).select("doc_id", *transformed()).checkpoint()
    known = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    model = fit_discriminant(stats.join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[f].to_numpy(zero_copy_only=False) for f in FEATURES])
            v = model.difference(x) if model else np.zeros(len(x))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(0.5 + 0.5 * v / (1 + np.abs(v)))})

    return stats.mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
