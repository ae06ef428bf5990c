"""Scoring must keep only one batch in memory, regardless of how many batches a task processes."""

import gc
import tracemalloc
import weakref

import numpy as np

from holdfast.models.tree_kernel import Branch, Split, TreeKernel


def test_scored_batch_is_freed_without_garbage_collection():
    splits = [Split(0, percent / 100, ()) for percent in range(100)]
    kernel = TreeKernel(
        splits, [Branch(split_index, 0.0, 1.0, 0.5) for split_index in range(100)]
    )
    features = [np.linspace(0, 1, 10_000)]
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(20):
            assert sum(kernel.leaf_values(features))[-1] == 100
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < len(splits) * len(features[0])


def test_split_masks_are_freed_after_each_grid_value(monkeypatch):
    original_goes_left = Split.goes_left
    mask_refs = []

    def goes_left_spy(split, features):
        mask = original_goes_left(split, features)
        mask_refs.append(weakref.ref(mask))
        return mask

    monkeypatch.setattr(Split, "goes_left", goes_left_spy)
    kernel = TreeKernel([Split(0, 30.0, ())], [Branch(0, 1.0, -1.0, 0.5)])
    for tenure in range(0, 73, 6):
        (values,) = kernel.leaf_values([np.full(10, tenure)])
        assert set(values) == {1.0 if tenure <= 30 else -1.0}
        assert mask_refs.pop()() is None
