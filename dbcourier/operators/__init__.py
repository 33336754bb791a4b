"""Relational building blocks: extract strategies, watermarks, batching, narrowing, metrics."""
