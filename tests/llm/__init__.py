"""Tests for the corpus-preparation operators and pipeline."""
