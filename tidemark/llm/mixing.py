"""Mixing sources to target weights by iterative proportional fitting.

Token weights of (source, language, topic) cells are raked until all three
marginals meet their targets. Each document is then kept with the probability
that gives its cell its share. Cells too small for their share are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINALS = ("source", "lang", "topic")


def tempered(tokens: np.ndarray, power: float = 0.8) -> np.ndarray:
    """Target shares that lean towards even ones: token shares raised to ``power``."""
    shares = np.where(tokens > 0, tokens.astype(float), 0) ** power * (tokens > 0)
    return shares / max(shares.sum(), 1e-300)


def rake(tokens: np.ndarray, groups: Sequence[np.ndarray], targets: Sequence[np.ndarray],
         tolerance: float = 1e-6, rounds: int = 1000) -> np.ndarray:
    """Weights of cells, summing to 1, whose sums by each of ``groups`` meet ``targets``.

    ``groups[m][i]`` is the group of cell ``i`` in marginal ``m``. Starting from
    token counts, each marginal in turn is scaled to its target until all fit.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        off = 0.0
        for group, target in zip(groups, targets):
            sums = np.bincount(group, weights, len(target))
            off = max(off, np.abs(sums - target).max(initial=0))
            weights = weights * np.divide(target, sums, out=np.zeros(len(target)), where=sums > 0)[group]
        if off < tolerance:
            break
    return weights


def keep_rates(tokens: np.ndarray, weights: np.ndarray, missing: float = 0.01) -> np.ndarray:
    """The share of each cell to keep, so that kept tokens are in proportion to ``weights``.

    The sample is made as large as possible while cells that are kept whole and
    still fall short lack at most ``missing`` of it. A cell's say is thus bounded
    by its weight, and one odd document cannot shrink the sample. Cells without
    tokens have no target and are kept whole.
    """
    ratio = np.divide(weights, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    order = np.argsort(-ratio)[:np.count_nonzero(ratio)]
    if not len(order):
        return np.ones(len(tokens))
    weight, held = np.cumsum(weights[order]), np.cumsum(tokens[order])
    short = np.flatnonzero(weight - held * ratio[order] <= missing)[-1]
    size = 1 / ratio[order[-1]] if short == len(order) - 1 else held[short] / (weight[short] - missing)
    return np.where(tokens > 0, np.minimum(size * ratio, 1), 1)


def _count(text: Column, char: str) -> Column:
    """How often a character occurs in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def kind_of_text(text: Column) -> Column:
    """A topic for texts without one, by what they are made of: table, marked-up text, short or long prose."""
    size = F.length(text)
    return (F.when(F.coalesce(size, F.lit(0)) == 0, "empty").when(_count(text, "|") > size * 0.02, "table")
            .when(_count(text, "%") + _count(text, "*") > size * 0.05, "marked up")
            .when(size < 1000, "short prose").otherwise("long prose"))


#: Wanted token shares by marginal and value, such as ``{"source": {"books": 0.5}, "lang": {"en": 0.7, "de": 0.3}}``.
Targets = Mapping[str, Mapping[str | None, float]]


def wanted_shares(values: Sequence[str | None], usual: np.ndarray, wanted: Mapping[str | None, float]) -> np.ndarray:
    """Target shares with those in ``wanted`` as given; other values divide the rest in proportion to ``usual``."""
    given = np.array([wanted.get(v, np.nan) for v in values], float)
    others = np.where(np.isnan(given), usual, 0)
    rest = max(0.0, 1 - np.nansum(given))
    shares = np.nan_to_num(given) + (others * rest / others.sum() if others.sum() else 0)
    return shares / max(shares.sum(), 1e-300)


def probabilities(docs: DataFrame, topic: Column, power: float = 0.8, targets: Targets | None = None) -> DataFrame:
    """One row per cell of ``docs(text, source, lang)``: its tokens, target share and sampling probability.

    A marginal's targets are those given in ``targets``, and otherwise its tempered
    token shares; ``keep_rates`` turns them into probabilities. Nulls form a group of
    their own. Tokens are counted by spaces; an empty text has none. Wanted values
    that no document has are left out.
    """
    tokens = F.when(F.length("text") > 0, _count(F.col("text"), " ") + 1).otherwise(0)
    cells = (docs.select(F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                         topic.alias("topic"), tokens.alias("tokens"))
             .groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")))
    found = cells.orderBy(*MARGINALS).collect()  # one row for each combination that occurs
    tokens = np.array([r.tokens for r in found], float)
    groups, shares = [], []
    for name in MARGINALS:
        values = {v: i for i, v in enumerate(dict.fromkeys(r[name] for r in found))}
        groups.append(np.array([values[r[name]] for r in found], int))
        usual = tempered(np.bincount(groups[-1], tokens, len(values)), power)
        shares.append(wanted_shares(list(values), usual, (targets or {}).get(name, {})))
    weights = rake(tokens, groups, shares)
    rows = [(r.source, r.lang, r.topic, int(r.tokens), int(r.docs), float(w), float(p))
            for r, w, p in zip(found, weights, keep_rates(tokens, weights))]
    return docs.sparkSession.createDataFrame(
        rows, "source string, lang string, topic string, tokens long, docs long, target double, probability double")


def sampled(docs: DataFrame, topic: Column, power: float = 0.8, seed: int = 7, targets: Targets | None = None) -> DataFrame:
    """Each document as ``doc``, with its ``topic``, its cell's ``probability`` and whether it is ``selected``.

    The draw depends on ``doc_id`` and ``seed`` alone, so it repeats. A document
    without an id is drawn by its text. ``docs`` may have any other columns.
    """
    cells = probabilities(docs, topic, power, targets)
    cell = lambda s, l, t: F.xxhash64(F.coalesce(s, F.lit("\0")), F.coalesce(l, F.lit("\0")), F.coalesce(t, F.lit("\0")))
    # as many entries as combinations of source, language and topic
    by_cell = F.broadcast(cells.select(cell(F.col("source"), F.col("lang"), F.col("topic")).alias("cell"), "probability"))
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = docs.select(F.struct("*").alias("doc"), topic.alias("topic"), draw.alias("draw"),
                        cell(F.col("source").cast("string"), F.col("lang").cast("string"), topic).alias("cell"))
    return drawn.join(by_cell, "cell").select("doc", "topic", "probability", (F.col("draw") < F.col("probability")).alias("selected"))


def mix(docs: DataFrame, topic: Column, power: float = 0.8, seed: int = 7, targets: Targets | None = None) -> DataFrame:
    """The selected documents, with the columns of ``docs``."""
    return sampled(docs, topic, power, seed, targets).where("selected").select("doc.*")
