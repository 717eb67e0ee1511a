"""Tests for the LLM corpus tools."""
