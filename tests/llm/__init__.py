"""Tests for the corpus operators. All texts, conversation turns and vectors are synthetic."""
