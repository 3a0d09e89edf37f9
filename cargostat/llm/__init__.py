"""Operators that turn raw documents, pages, vectors and conversations into language-model training data."""
