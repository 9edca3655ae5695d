"""Saved models: forecasts without training, and models that outlast new input files."""

import os
import shutil

import pytest
from tidecast.plans import learning, sentiment
from tidecast.plans.modelling import modelling_stage, sentiment_level
from tidecast.sources import models as saved


@pytest.fixture
def own_copy(sf001, tmp_path):
    """Input tables that a test may add to."""
    return shutil.copytree(sf001, tmp_path / "tables").as_posix()


def no_training(monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("trained again")
    monkeypatch.setattr(learning, "_optimize", refuse)
    monkeypatch.setattr(sentiment, "sentiment_optimize", refuse)


def test_publishing_replaces_the_version_in_use(spark, tmp_path):
    root = str(tmp_path / "model")
    assert saved.published(spark, root) is None
    for version in ("b", "a"):
        saved.publish(spark, root, version)
        assert saved.published(spark, root) == f"{root}/{version}"
