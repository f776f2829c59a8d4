"""The catalogue lists every analysis the plans define, under its own name."""

from __future__ import annotations

import inspect

from linetally import catalog
from linetally.plans import (
    words,
)


def test_catalogued_functions_take_a_session_and_a_folder():
    for name, fn in catalog.ANALYSES.items():
        params = list(inspect.signature(fn).parameters)
        keyed = ["key"] if name in catalog.KEYED else []
        assert params == ["spark", "base_dir", *keyed], name
