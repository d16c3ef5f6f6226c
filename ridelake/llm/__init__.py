"""Text preprocessing for language model training: scanning, filtering, scoring, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is processed without truncation;
- each input row gets its own result, even if the row is a duplicate or its ``doc_id`` is null or not unique;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

from ridelake.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
