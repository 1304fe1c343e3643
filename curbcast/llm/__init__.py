"""Text corpus preprocessing for language model training.

Document operators read ``doc_id`` and ``text``. Both may be null or duplicated: each row is treated
as a separate document. Other columns are passed through or ignored regardless of name, except that
an operator's output column overwrites an existing column with the same name.

Nothing else in the library imports this subpackage.
"""
