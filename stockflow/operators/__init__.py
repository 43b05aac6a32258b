"""Refine jobs (raw text to typed tables) and generic per-key operators."""
