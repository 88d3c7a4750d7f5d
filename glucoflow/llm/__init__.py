"""Preparing text for training language models: cleaning, de-duplication, mixing and encoding.

Each module holds one operator with a general interface; ``jobs`` applies them to whole tables.
"""
