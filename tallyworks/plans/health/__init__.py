"""Typed CSV ingestion, type inference and sampling for hospital admissions."""
