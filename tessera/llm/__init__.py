"""Operators that turn raw documents into training data: rules, classifiers, duplicates, tokens."""
