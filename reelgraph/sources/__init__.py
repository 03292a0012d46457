"""Readers for the project's tables and raw text inputs, and line writers."""
