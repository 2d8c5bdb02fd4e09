"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame with an integer `doc_id` column and a `text` column, and documents how it handles
edge cases. Nothing else in the library depends on this package.
"""

from shiftdesk.session import register_pickle_by_value

register_pickle_by_value(__name__)
