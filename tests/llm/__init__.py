"""Tests for the text operators. All texts, labels and pages built here are synthetic."""
