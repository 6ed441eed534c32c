"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. They read only
their documented columns, so extra columns can have any name. Null text is treated as empty,
texts are never truncated, and empty input produces an empty result with the usual schema.
"""

from fadeout.session import register_module_by_value

register_module_by_value(__name__)
