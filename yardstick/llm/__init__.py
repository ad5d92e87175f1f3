"""Operators that turn raw crawled text and embeddings into model training data."""
