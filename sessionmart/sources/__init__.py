"""Ingestion and storage: feed definitions, delivered files, bronze tables, seeds and persisted tables."""
