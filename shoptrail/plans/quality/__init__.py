"""Data quality audits for exports, messages and stored hits."""
