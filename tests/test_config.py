"""Tests for RunConfig validation and serialization."""

import json

import pytest

from topicloom import RunConfig


@pytest.mark.parametrize(
    "settings",
    [
        {"num_topics": 1},
        {"min_text_length": 60_000},
        {"min_tokens": None},
        {"vocab_size": 0},
        {"max_df": 1.5},
        {"max_df": None, "apply_max_df": True},
        {"weighting": "binary"},
        {"subsampling_rate": 0},
    ],
)
def test_validation_error_names_invalid_setting(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        RunConfig(**settings)


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="num_topic"):
        RunConfig.from_dict({"num_topic": 5})


def test_config_round_trips_through_json():
    config = RunConfig(vocab_size=None, stop_languages=("nl",))
    assert RunConfig.from_dict(json.loads(json.dumps(config.to_dict()))) == config


def test_uses_default_cap_when_vocab_size_is_none():
    assert RunConfig(vocab_size=None).vocabulary_cap == 262_144
