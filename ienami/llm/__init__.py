"""Operators that turn a text corpus into training data for language models.

They take documents as a DataFrame with a bigint `doc_id` and a string `text`. Nothing else in the library depends on
this package.
"""

from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)
