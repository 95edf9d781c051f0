"""Which traits go with more women among authorships, all other traits being equal.

A logistic regression without penalty needs the data only as counts of women and men per combination of
traits. Spark sums these counts' contributions to the normal equations in every step; what reaches the
driver has the size of the number of trait levels squared, whatever the number of authorships.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.operators.participation import TRAITS, by_level, trait_cells
from participa.session import checkpoint_root

# Log-odds from which a combination with one gender only counts as fully explained: its effects grow without end.
FAR = 15.0


def authorship_factors(authorships: DataFrame, traits: Sequence[str] = (*TRAITS, "year")) -> DataFrame:
    """Authorships, women and men per trait level, and its odds of being a woman relative to the trait's largest level.

    All traits have their effect at once. odds_ratio is missing for a level with women only or men only, and
    where the data don't determine it, for instance because two traits always come together.
    """
    checkpoint_root(authorships.sparkSession)
    cells = trait_cells(authorships, traits).checkpoint()
    levels = by_level(cells, traits).groupBy("attribute", "level").agg(*[F.sum(c).alias(c) for c in ("n_authorships", "n_female", "n_male")]).collect()
    levels.sort(key=lambda r: (traits.index(r.attribute), -r.n_authorships, r.level is None, r.level))
    place = {(r.attribute, r.level): i + 1 for i, r in enumerate(levels)}
    effects, free = _fit(cells, traits, place)
    rows, reference = [], 0
    for i, r in enumerate(levels, 1):
        if i == 1 or r.attribute != levels[i - 2].attribute:
            reference = i
        contrast = np.zeros(len(effects))
        contrast[i] += 1
        contrast[reference] -= 1
        determined = r.n_female and r.n_male and np.abs(free.T @ contrast).max(initial=0) < 1e-6
        odds = 1.0 if i == reference else float(np.exp(contrast @ effects)) if determined else None
        rows.append((*r, odds))
    schema = "attribute string, level string, n_authorships bigint, n_female bigint, n_male bigint, odds_ratio double"
    return authorships.sparkSession.createDataFrame(rows, schema)


def _fit(cells: DataFrame, traits: Sequence[str], place: dict[tuple, int]) -> tuple[np.ndarray, np.ndarray]:
    """Effects of the intercept and all levels, and the directions in which the data leave them free."""
    known = cells.where("n_female + n_male > 0")
    size = len(place) + 1
    effects = np.zeros(size)
    step, best = np.zeros(size), -np.inf
    while True:
        likelihood, gradient, curvature, design = _sums(known, traits, place, effects + step)
        if likelihood < best - 1e-9 * abs(best):
            step /= 2
            continue
        best, effects = likelihood, effects + step
        if np.abs(gradient).max() < 1e-7 + 1e-13 * curvature[0, 0]:
            break
        values, vectors = np.linalg.eigh(curvature)
        held = values > 1e-12 * max(values[-1], 1e-300)
        step = vectors[:, held] @ ((vectors[:, held].T @ gradient) / values[held])
        if np.abs(step).max(initial=0) < 1e-12:
            break
    values, vectors = np.linalg.eigh(design)
    return effects, vectors[:, values < 1e-9 * max(values[-1], 1.0)]


def _sums(cells: DataFrame, traits: Sequence[str], place: dict[tuple, int], effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and curvature, and the products of the design of all cells not fully explained."""
    size = len(effects)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + 2 * size * size)
        for batch in batches:
            columns = [np.array([place[t, level] for level in batch.column(t).to_pylist()]) for t in traits]
            index = np.stack([np.zeros(batch.num_rows, np.int64), *columns], axis=1)
            women, men = (batch.column(c).to_numpy().astype(float) for c in ("n_female", "n_male"))
            odds = effects[index].sum(axis=1)
            chance = 1 / (1 + np.exp(-odds))
            total[0] -= (women * np.logaddexp(0, -odds) + men * np.logaddexp(0, odds)).sum()
            rest = women - (women + men) * chance
            open_ = (women * men > 0) | (np.abs(odds) < FAR)
            pairs = (index[:, :, None] * size + index[:, None, :]).reshape(len(index), -1)
            each = index.shape[1]
            total[1 : 1 + size] += np.bincount(index.ravel(), np.repeat(rest, each), size)
            for i, weight in enumerate(((women + men) * chance * (1 - chance), open_.astype(float))):
                at = 1 + size + i * size * size
                total[at : at + size * size] += np.bincount(pairs.ravel(), np.repeat(weight, each * each), size * size)
        yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    total = np.sum([np.frombuffer(r.sums) for r in cells.mapInArrow(partial, "sums binary").collect()], axis=0)
    curvature, design = total[1 + size :].reshape(2, size, size)
    return float(total[0]), total[1 : 1 + size], curvature, design
