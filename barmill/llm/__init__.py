"""Prepare a text corpus for language model training.

The operators filter, deduplicate, score, mix and store documents. A document is a row with a
``doc_id`` and a ``text``; some operators also read its ``lang`` and ``source``. Unless an operator
states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id cannot be referenced and are dropped. Rows that share an id are
  deduplicated, keeping the row whose text sorts last.
- Other columns are ignored regardless of their names, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from barmill.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)
