"""Preparing text corpora for language-model training.

Each module holds one operator over document tables; ``queries`` applies them
to the standard tables of a data folder.
"""
