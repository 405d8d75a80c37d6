"""Training data preparation for language models: filtering, deduplication, formatting and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``; see ``documents`` for how they
handle edge cases. ``jobs`` runs each operator on a directory of corpus tables.
"""

from tabreg.functions.batches import register_pickle_by_value

register_pickle_by_value(__name__)
