"""Mixing data sources to target weights.

A mixture is stated by its margins: which share of all tokens each source, each language and each topic should
have. Iterative proportional fitting scales the corpus's own table of tokens by source, language and topic until
every margin is met, which changes the joint distribution as little as possible. Each document is then kept with
the probability that its cell of that table calls for.

Every value of a column can have a target of its own. Targets and cells are tables; only a table of cells that is
small enough is fitted in memory, where a turn needs no Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch

OTHER = None
# Cells up to which the fit runs in memory and the rates are sent to every executor.
SMALL_CELLS = 500_000


def rake(tokens: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-9, turns: int = 1000) -> np.ndarray:
    """Scale cell totals until each margin has its target shares.

    ``places[d][c]`` is the category of cell ``c`` in dimension ``d``. Categories without tokens can't get any;
    their target goes to the others in proportion. Margins that contradict each other end in a compromise.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(turns):
        before = weights
        for place, target in zip(places, targets):
            now = np.bincount(place, weights, len(target))
            wanted = np.where(now > 0, target, 0)
            if wanted.sum() > 0:
                weights = weights * np.divide(wanted / wanted.sum(), now, out=np.zeros_like(now), where=now > 0)[place]
        if np.abs(weights - before).max(initial=0) < tolerance:
            break
    return weights


def sampling_rates(tokens: np.ndarray, weights: np.ndarray, keep_share: float) -> np.ndarray:
    """How often a document of each cell should be used, scaled so that keeping it with that probability (one at
    most) leaves ``keep_share`` of all tokens, or all that the mixture has a use for."""
    rates = np.divide(weights, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    usable = tokens[rates > 0].sum()
    goal, low, high = min(keep_share * tokens.sum(), usable), 0.0, 1 / rates[rates > 0].min(initial=1)
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (scale, high) if (tokens * np.minimum(1, scale * rates)).sum() < goal else (low, scale)
    return rates * high


def _rake_table(cells: DataFrame, scratch: Scratch, margins: int, tolerance: float = 1e-9, turns: int = 1000) -> DataFrame:
    """:func:`rake` for a table with the columns ``mixing_<k>``, ``target_<k>`` and ``tokens``; adds ``weight``."""
    whole = cells.agg(F.sum("tokens")).first()[0]
    cells = scratch.save(cells.withColumn("weight", F.col("tokens") / F.lit(float(whole))), "turn-0")
    for turn in range(1, turns + 1):
        scaled = cells.withColumn("before", F.col("weight"))
        for k in range(margins):
            now = scaled.groupBy(F.col(f"mixing_{k}").alias("value")).agg(F.sum("weight").alias("now"), F.first(f"target_{k}").alias("target")).where("now > 0")
            wanted = now.agg(F.sum("target").alias("wanted"))
            factors = now.crossJoin(F.broadcast(wanted)).select("value", F.when(F.col("wanted") > 0, F.col("target") / F.col("wanted") / F.col("now")).otherwise(1.0).alias("factor"))
            joined = scaled.join(factors, scaled[f"mixing_{k}"].eqNullSafe(factors["value"]), "left")
            scaled = joined.withColumn("weight", F.col("weight") * F.coalesce("factor", F.lit(0.0))).drop("value", "factor")
        scaled = scratch.save(scaled, f"turn-{turn}")
        scratch.remove(f"turn-{turn - 1}")
        cells = scaled.drop("before")
        if scaled.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] < tolerance:
            break
    return cells


def _table_rates(cells: DataFrame, keep_share: float) -> DataFrame:
    """:func:`sampling_rates` for a table with ``tokens`` and ``weight``; adds ``mixing_rate``."""
    rated = cells.withColumn("mixing_rate", F.col("weight") / F.col("tokens"))
    used = F.col("mixing_rate") > 0
    whole, usable, least = rated.agg(F.sum("tokens"), F.sum(F.when(used, F.col("tokens"))), F.min(F.when(used, F.col("mixing_rate")))).first()
    goal, low, high = min(keep_share * whole, usable or 0), 0.0, 1 / (least or 1)
    for _ in range(17):  # each pass narrows the range to a 64th
        scales = np.linspace(low, high, 65)
        left = rated.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("mixing_rate") * float(x))) for x in scales[1:-1])).first()
        k = sum(tokens < goal for tokens in left)
        low, high = float(scales[k]), float(scales[k + 1])
    return rated.withColumn("mixing_rate", F.col("mixing_rate") * high)


def tempered_shares(docs: DataFrame, column: str, tokens: Column, power: float = 0.7) -> DataFrame:
    """Target shares that flatten a margin: each value's share of tokens to a power below one. A table of ``value``
    and ``share`` with a row for every value that has tokens, null among them."""
    sizes = docs.groupBy(docs[column].cast("string").alias("value")).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    flat = sizes.select("value", F.pow("tokens", F.lit(power)).alias("share"))
    return flat.crossJoin(F.broadcast(flat.agg(F.sum("share").alias("whole")))).select("value", (F.col("share") / F.col("whole")).alias("share"))


@dataclass
class Mixture:
    """For every cell, how often its documents should be used: ``cells`` has a column ``mixing_<k>`` for each of
    ``targets`` and ``mixing_rate``."""

    targets: dict[str, dict[str | None, float] | DataFrame]
    cells: DataFrame
    small: bool = True

    def rate(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a struct ``mixing`` of ``rate`` and ``probability`` (the rate, one at most), which replaces a column
        of that name."""
        places = [f"place_{k}" for k in range(len(self.targets))]
        # The documents' own columns travel in a struct, so their names can't clash with those of the cells.
        placed = docs.select(F.struct(docs["*"]).alias("document"), *(_category(docs[name], shares).alias(c) for c, (name, shares) in zip(places, self.targets.items())))
        same = [placed[c].eqNullSafe(self.cells[f"mixing_{k}"]) for k, c in enumerate(places)]
        rate = F.coalesce(self.cells["mixing_rate"], F.lit(0.0))
        joined = placed.join(F.broadcast(self.cells) if self.small else self.cells, same, "left")
        kept = [F.col(f"document.`{name}`") for name in docs.columns if name.lower() != "mixing"]
        return joined.select(*kept, F.struct(rate.alias("rate"), F.least(rate, F.lit(1.0)).alias("probability")).alias("mixing"))


def _category(value: Column, shares: dict[str | None, float] | DataFrame) -> Column:
    if isinstance(shares, DataFrame):
        return value.cast("string")
    return F.when(value.isin([name for name in shares if name is not OTHER]), value.cast("string"))


def _target_table(spark: SparkSession, shares: dict[str | None, float] | DataFrame) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares
    return spark.createDataFrame([(None if name is OTHER else str(name), float(share)) for name, share in shares.items()], "value string, share double")


def fit_mixture(docs: DataFrame, targets: dict[str, dict[str | None, float] | DataFrame], tokens: Column, keep_share: float = 0.8) -> Mixture:
    """Fit a mixture to the documents' columns named in ``targets``.

    ``targets[column]`` says which share of tokens the rows with each value should have. In a dictionary, the key None
    stands for all values not named, nulls included, which otherwise get nothing. A table of ``value`` and ``share``
    names as many values as there are; null is one of them. An empty input gives a mixture without cells.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "mixture")
    columns = [f"mixing_{k}" for k in range(len(targets))]
    placed = docs.select(*(_category(docs[name], shares).alias(c) for c, (name, shares) in zip(columns, targets.items())), tokens.alias("tokens"))
    cells = placed.groupBy(*columns).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
    for k, shares in enumerate(targets.values()):
        wanted = _target_table(spark, shares).select(F.col("value"), F.col("share").alias(f"target_{k}"))
        cells = cells.join(wanted, cells[columns[k]].eqNullSafe(wanted["value"]), "left").drop("value").fillna(0.0, [f"target_{k}"])
    cells = scratch.save(cells, "cells")
    if cells.count() > SMALL_CELLS:
        return Mixture(targets, scratch.save(_table_rates(_rake_table(cells, scratch, len(targets)), keep_share).select(*columns, "mixing_rate"), "rates"), False)
    table = cells.toPandas()
    places, wanted = [], []
    for k, column in enumerate(columns):
        place, names = table[column].factorize(use_na_sentinel=False)
        target = np.zeros(len(names))
        target[place] = table[f"target_{k}"]
        places.append(place)
        wanted.append(target)
    sizes = table["tokens"].to_numpy(float)
    rates = sampling_rates(sizes, rake(sizes, places, wanted), keep_share)
    rows = [(*(None if value is None else str(value) for value in names), float(rate)) for *names, rate in zip(*(table[c] for c in columns), rates)]
    return Mixture(targets, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", mixing_rate double"))


def is_sampled(doc_id: Column, probability: Column, seed: int = 0) -> Column:
    """Whether a document belongs to the sample: fixed by its id and the seed, whatever the order of rows, so rows
    that share an id stay or go together."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(2**53))
    return place < probability
