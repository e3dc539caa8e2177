"""Tests for the corpus operators. All texts, conversations, addresses and keys are synthetic."""
