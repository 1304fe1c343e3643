"""Tests for the corpus operators. All texts, names and numbers in them are synthetic."""
