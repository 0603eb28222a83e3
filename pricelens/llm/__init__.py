"""Operators that turn raw documents into training data: cleaning, deduplication, mixing and packing."""
