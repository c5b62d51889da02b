"""Jobs that move hits between exports, topics and tables."""
