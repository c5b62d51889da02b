"""Individual pipeline steps exposed as queries for debugging unexpected metrics."""
