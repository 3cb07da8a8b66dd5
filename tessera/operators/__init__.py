"""Fitted state, metrics, ordered prefix sums and the three learners."""
