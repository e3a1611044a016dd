"""Operators that prepare text, page and vector corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies them to
whole tables and returns compact per-row reports.
"""
