"""Targets of the source mix against an independent calculation; memory and scores of the quality classifier."""

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from sheetlake.llm import quality_classifier, source_mix


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 10, "c": 5, "d": 700, None: 1}, {"z": 3, "é": 4000, "B": 1, "a": 0}, {None: 7}, {"a": 0},
])
def test_targets_share_by_weight_and_stop_at_three_times_the_size(spark, sizes):
    order = sorted((s for s in sizes if s is not None), key=str) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    want, left, still = {s: Fraction(0) for s in sizes}, Fraction(sum(sizes.values())), set(sizes)
    # Share out what is left by weight, again and again, until no source is above its limit.
    while left and still:
        part = left / sum(weight[s] for s in still)
        left = Fraction(0)
        for s in sorted(still, key=str):
            want[s] += part * weight[s]
            if want[s] >= 3 * sizes[s]:
                left += want[s] - 3 * sizes[s]
                want[s] = Fraction(3 * sizes[s])
                still.discard(s)
    got = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx({s: float(x) for s, x in want.items()})


def test_training_memory_does_not_grow_with_the_hashed_text():
    draw = np.random.default_rng(0)
    words = ["".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(5000)]
    texts = pa.array([" ".join(draw.choice(words, 380)) for _ in range(3000)])
    tracemalloc.start()
    quality_classifier.train_shard(texts, np.arange(3000) % 2, quality_classifier.Training(epochs=1))
    assert tracemalloc.get_traced_memory()[1] < 100e6


def test_a_score_does_not_depend_on_the_next_text():
    texts = ["a b", "a c", "", "b a", "b b b", "b"]
    weights = np.random.default_rng(1).normal(size=(1 << 10) + 1)
    alone = [quality_classifier.text_scores(pa.array([t]), weights, 10)[0] for t in texts]
    assert quality_classifier.text_scores(pa.array(texts), weights, 10).tolist() == pytest.approx(alone)
