"""Run configuration for text filtering, feature extraction and LDA training."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any

# Vocabulary size limit when vocab_size is None; matches Spark's CountVectorizer default.
OPEN_VOCABULARY_CAP = 1 << 18
WEIGHTINGS = ("tfidf", "count")
SETTING_MINIMUMS = {
    "num_topics": 2,
    "max_iterations": 1,
    "min_df": 1,
    "terms_per_topic": 1,
    "vocab_size": 1,
}
OPTIONAL_SETTINGS = ("vocab_size", "max_df")
CORPUS_SETTINGS = (
    "min_text_length",
    "max_text_length",
    "min_token_length",
    "max_token_length",
    "min_tokens",
)


@dataclass(frozen=True)
class RunConfig:
    """Validated settings for a run. All bounds are inclusive and lengths are in code points.

    Attributes:
        min_text_length, max_text_length: Length bounds for the raw text, before any cleaning.
        min_token_length, max_token_length: Length bounds for a cleaned token.
        min_tokens: Minimum token count, including repeats, to keep a document in the corpus.
        stop_languages: Stop word lists to merge; applied to all documents regardless of language.
        vocab_size: Maximum vocabulary size; None means ``OPEN_VOCABULARY_CAP``.
        min_df: Minimum number of documents that a vocabulary term must occur in.
        max_df: Maximum fraction of documents that a vocabulary term may occur in. It is always
            recorded with the run, but takes effect only when ``apply_max_df`` is set.
        weighting: Train on "tfidf" weights or on the raw "count" of each term.
        num_topics: Number of topics. Both Dirichlet priors are initialized to ``1 / num_topics``.
        max_iterations: Number of training iterations, with one mini-batch each.
        subsampling_rate: Probability that a document is sampled into a given mini-batch.
        learning_offset, learning_decay: The step size at step ``t`` is ``(offset + t) ** -decay``.
        learn_doc_prior: Whether training also optimizes the document-topic prior.
        seed: Random seed for topic initialization and mini-batch sampling.
        terms_per_topic: Number of top terms per topic in exports and charts.
    """

    min_text_length: int = 100
    max_text_length: int = 50_000
    min_token_length: int = 3
    max_token_length: int = 20
    min_tokens: int = 15
    stop_languages: tuple[str, ...] = ("id", "en")

    vocab_size: int | None = 25_000
    min_df: int = 5
    max_df: float | None = 0.85
    apply_max_df: bool = False
    weighting: str = "tfidf"

    num_topics: int = 20
    max_iterations: int = 25
    subsampling_rate: float = 0.05
    learning_offset: float = 1024.0
    learning_decay: float = 0.51
    learn_doc_prior: bool = True
    seed: int = 42

    terms_per_topic: int = 15

    def __post_init__(self) -> None:
        errors = self._missing_settings() or self._broken_rules()
        if errors:
            raise ValueError("Invalid run config: " + "; ".join(errors))
        object.__setattr__(self, "stop_languages", tuple(self.stop_languages))

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> RunConfig:
        """Build a config from parsed JSON, rejecting unknown keys."""
        unknown = set(settings) - {field.name for field in fields(cls)}
        if unknown:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown))}")
        return cls(**settings)

    def to_dict(self) -> dict[str, Any]:
        """Return all settings as a JSON-serializable dict."""
        return {**asdict(self), "stop_languages": list(self.stop_languages)}

    @property
    def vocabulary_cap(self) -> int:
        """The effective maximum vocabulary size."""
        return OPEN_VOCABULARY_CAP if self.vocab_size is None else self.vocab_size

    def step_size(self, step: int) -> float:
        """Return the learning rate for the given training step (1-based)."""
        return (self.learning_offset + step) ** -self.learning_decay

    def _missing_settings(self) -> list[str]:
        return [
            f"{name} is missing"
            for name, value in asdict(self).items()
            if value is None and name not in OPTIONAL_SETTINGS
        ]

    def _broken_rules(self) -> list[str]:
        rules = {
            "min_text_length exceeds max_text_length": self.min_text_length
            <= self.max_text_length,
            "token lengths must rise from 1": 1
            <= self.min_token_length
            <= self.max_token_length,
            "max_df must lie in (0, 1]": self.max_df is None or 0 < self.max_df <= 1,
            "apply_max_df needs a max_df": not self.apply_max_df
            or self.max_df is not None,
            f"weighting must be one of {WEIGHTINGS}": self.weighting in WEIGHTINGS,
            "subsampling_rate must lie in (0, 1]": 0 < self.subsampling_rate <= 1,
            "learning_offset must not be negative": self.learning_offset >= 0,
            "learning_decay must be positive": self.learning_decay > 0,
            "seed must not be negative": self.seed >= 0,
        }
        for name, minimum in SETTING_MINIMUMS.items():
            value = getattr(self, name)
            rules[f"{name} must be at least {minimum}"] = (
                value is None or value >= minimum
            )
        return [message for message, is_valid in rules.items() if not is_valid]
