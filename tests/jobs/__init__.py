"""Tests for job outputs, option handling and reruns."""
