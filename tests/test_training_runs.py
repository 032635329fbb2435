"""Saved recommenders, the model registry, and the jobs that train, score and compare models."""

from __future__ import annotations

import json

import numpy as np
import pytest
from cartwise.sources.registry import ModelRegistry, UnknownVersionError


def test_registry_has_exactly_one_production_version(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.production() is None
    for version in ("a", "b", "c"):
        (tmp_path / "versions" / version / "model" / "manifest").mkdir(parents=True)
        (tmp_path / "versions" / version / "model" / "manifest" / "_SUCCESS").touch()
    (tmp_path / "versions" / "half" / "model").mkdir(parents=True)  # a run that stopped before its end
    with pytest.raises(UnknownVersionError):
        registry.promote("half")
    for version in ("a", "b", "b", "a", "c", "a"):
        registry.promote(version)
        assert registry.production() == version
    assert {r.version: r.status for r in registry.versions().collect()} == {
        "a": "production", "b": "archived", "c": "archived", "half": "candidate"}
