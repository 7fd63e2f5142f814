"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these rules:

- Null text is treated as empty, and long texts are never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Extra columns never collide with an operator's own: reports omit them, and filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.

Token ids are encoded as binary values of little-endian unsigned 32-bit integers.
"""

from salescast.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
