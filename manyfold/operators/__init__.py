"""Distributed operators keyed by dataset: roles, profiles, transforms, splits, metrics and learners."""
