"""Feature presets: which record columns feed each model, in vector order.

A record has twenty numeric attributes named by position, ``c0`` .. ``c19``,
and an outcome code. Each model family reads its own ordered subset; the tree
preset lists ``c15`` twice on purpose, so its vector has 14 entries.
"""

from __future__ import annotations

FEATURE_COLUMNS = [f"c{i}" for i in range(20)]


def _cols(*positions: int) -> list[str]:
    return [f"c{i}" for i in positions]


# Column positions of each preset, in the order they enter the feature vector.
PRESETS: dict[str, list[str]] = {
    "svm": _cols(*range(0, 20)),
    "tree": _cols(0, 1, 2, 3, 4, 5, 6, 10, 14, 15, 15, 16, 17, 18),
    "logreg": _cols(0, 1, 2, 3, 4, 5, 8, 9, 10, 14, 15, 16, 17, 18, 19),
    "kmeans": _cols(0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 14, 15, 16, 17, 18, 19),
}

# Label rule of each preset: classifiers use three classes, k-means two.
PRESET_LABELS = {"svm": "three_way", "tree": "three_way", "logreg": "three_way", "kmeans": "binary"}

# Training fraction of each classifier's seeded split.
TRAIN_FRACTIONS = {"svm": 0.5, "tree": 0.7, "logreg": 0.6}

SPLIT_SEED = 11


def preset_columns(preset: str) -> list[str]:
    """Ordered feature columns of a preset; a repeated column appears twice."""
    try:
        return list(PRESETS[preset])
    except KeyError:
        raise ValueError(f"unknown preset {preset!r}; choose from {sorted(PRESETS)}") from None


def distinct_columns(preset: str) -> list[str]:
    """The preset's columns without repeats, in first-seen order."""
    seen: list[str] = []
    for c in preset_columns(preset):
        if c not in seen:
            seen.append(c)
    return seen


def field_positions(preset: str) -> list[int]:
    """Positions of the preset's columns within a comma-split line."""
    return [int(c[1:]) for c in preset_columns(preset)]
