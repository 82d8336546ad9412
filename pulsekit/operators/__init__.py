"""Reusable relational building blocks for cohort analytics."""
