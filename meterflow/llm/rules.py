"""Quality rules: a decision list learned from labelled document statistics.

Sequential covering: each rule is a conjunction of thresholds that marks
documents as poor. It is grown on one part of the labelled rows, one threshold
at a time by information gain, then pruned on the other part. Rows that a rule
marks are set aside and the next rule is learned from the rest. The result is
an ordered ``CASE WHEN`` expression a reader can check line by line.

Labelled rows stay in Spark: the statistics are cut into bins once, and every
step asks for counts per statistic and bin. Only those counts reach the
driver; their number depends on the statistics and bins, not on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text_stats import document_statistics
from meterflow.session import checkpoint_root

FEATURES = (
    "symbol_share", "upper_share", "exclaims_per_word",
    "dup_line_share", "repeat_word_share", "distinct_word_share", "mean_word_chars",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Threshold:
    feature: str
    at_least: bool
    value: float

    def column(self) -> Column:
        c = F.col(self.feature)
        return c >= self.value if self.at_least else c < self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    """Documents that meet every threshold are poor."""

    thresholds: tuple[Threshold, ...]

    def column(self) -> Column:
        cond = F.lit(True)
        for t in self.thresholds:
            cond = cond & t.column()
        return cond

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def _cut_points(labelled: DataFrame, features: tuple[str, ...], bins: int) -> dict[str, list[float]]:
    """Quantiles of each statistic within each class, and the middles between them.

    Where classes lie apart, a middle leaves room on either side.
    """
    at = [k / bins for k in range(bins + 1)]
    rows = labelled.groupBy("good").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in features]).collect()
    cuts = {}
    for f in features:
        values = sorted({float(v) for r in rows for v in (r[f] or [])})
        cuts[f] = sorted({*values, *((a + b) / 2 for a, b in zip(values, values[1:]))})
    return cuts


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    if p == 0:
        return 0.0
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))


def _candidates(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Threshold, tuple[int, int]]:
    """(poor, good) row counts that each possible threshold would mark."""
    cells = F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"_bin_{f}").alias("b")) for f in cuts])
    counts = (
        rows.select("_poor", "_good", F.explode(cells).alias("c"))
        .groupBy("c.f", "c.b").agg(F.sum("_poor").alias("poor"), F.sum("_good").alias("good")).collect()
    )
    found: dict[Threshold, tuple[int, int]] = {}
    for f, values in cuts.items():
        by_bin = {r["b"]: (r["poor"], r["good"]) for r in counts if r["f"] == f}
        total = [sum(v[k] for v in by_bin.values()) for k in (0, 1)]
        below = [0, 0]
        for b, value in enumerate(values):
            below = [x + y for x, y in zip(below, by_bin.get(b, (0, 0)))]
            found[Threshold(f, False, value)] = (below[0], below[1])
            found[Threshold(f, True, value)] = (total[0] - below[0], total[1] - below[1])
    return found


def learn_rules(
    labelled: DataFrame,
    features: tuple[str, ...] = FEATURES,
    bins: int = 24,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn rules for poor documents from ``labelled`` (doc_id, good, the features).

    Two thirds of the rows, by a hash of doc_id, grow rules; the rest prune
    them. A rule grows as long as a further threshold gains information. Learning ends when a pruned rule marks fewer than ``min_covered``
    poor rows of the pruning part, or less than ``min_precision`` of what it
    marks there is poor. Rows with a null label are left out. Without rows of
    both classes there is nothing to tell apart and the list is empty.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.where(F.col("good").isNotNull())
    cuts = _cut_points(labelled, features, bins)

    def bin_of(f: str) -> Column:
        edges = F.array(*[F.lit(v) for v in cuts[f]]).cast("array<double>")
        return F.size(F.filter(edges, lambda v: v <= F.col(f)))

    rest = (
        labelled.select(
            (F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2).alias("_grow"), "good",
            *[bin_of(f).alias(f"_bin_{f}") for f in features],
        )
        .groupBy("_grow", *[f"_bin_{f}" for f in features])
        .agg(F.sum((~F.col("good")).cast("long")).alias("_poor"), F.sum(F.col("good").cast("long")).alias("_good"))
        .checkpoint()
    )

    def met(thresholds: list[Threshold]) -> Column:
        cond = F.lit(True)
        for t in thresholds:
            above = F.col(f"_bin_{t.feature}") > cuts[t.feature].index(t.value)
            cond = cond & (above if t.at_least else ~above)
        return cond

    def totals(rows: DataFrame) -> tuple[int, int]:
        r = rows.agg(F.sum("_poor"), F.sum("_good")).first()
        return r[0] or 0, r[1] or 0

    rules: list[Rule] = []
    while True:
        grown: list[Threshold] = []
        p0, n0 = totals(rest.where("_grow"))
        if p0 == 0 or n0 == 0:
            break
        while n0:
            found = _candidates(rest.where(F.col("_grow") & met(grown)), cuts)
            best = max(found, key=lambda t: (_gain(*found[t], p0, n0), -found[t][1], str(t)), default=None)
            if best is None or _gain(*found[best], p0, n0) <= 0:
                break
            grown.append(best)
            p0, n0 = found[best]
        if not grown:
            break
        # Prune: keep the leading thresholds that do best on rows the rule has not seen.
        held = rest.where(~F.col("_grow"))
        marks = held.agg(*[
            F.sum(F.when(met(grown[: k + 1]), F.col(c)).otherwise(0)).alias(f"{c}{k}")
            for k in range(len(grown)) for c in ("_poor", "_good")
        ]).first()
        scores = []
        for k in range(len(grown)):
            p, n = marks[f"_poor{k}"] or 0, marks[f"_good{k}"] or 0
            scores.append(((p - n) / max(1, p + n), p, -k))
        worth, p, k = max(scores)
        if p < min_covered or (worth + 1) / 2 < min_precision:
            break
        kept = grown[: 1 - k]
        rules.append(Rule(tuple(kept)))
        rest = rest.where(~met(kept))
    return rules


def keep_expression(rules: list[Rule]) -> Column:
    """The decision list: false from the first rule that a document meets, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.column(), F.lit(False)).otherwise(verdict)
    return verdict


def judge_documents(documents: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has doc_id and quality (1 good, 0 poor). A document fails the
    base rules with fewer than 20 words, or with over 30 percent of its words
    in repeated eight-word windows. It is kept if it passes them and no
    learned rule marks it. Rules are learned from labelled documents that pass
    the base rules. Null and empty texts have no words and fail. With no
    usable label only the base rules count. ``keep`` names further columns of
    ``documents`` to return; they must not be named like a statistic.
    """
    checkpoint_root(documents.sparkSession)
    stats = document_statistics(documents.select(F.struct("doc_id", *keep).alias("doc_id"), "text"))
    stats = stats.select("doc_id.*", *stats.columns[1:]).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    ).checkpoint()
    known = labels.select(F.col("doc_id"), (F.col("quality") == 1).alias("good")).where("good is not null")
    rules = learn_rules(stats.where(~F.col("base_failed")).join(known, "doc_id"))
    return stats.withColumn("kept", ~F.col("base_failed") & keep_expression(rules))
