"""Incremental batch updates that apply new, late and corrected rows to stored tables."""
